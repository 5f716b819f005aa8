import math
from itertools import product

import numpy as np
import pytest

from tests.support import collect_dicts, run_sql, table, collect_tuples
from txnrisk.jobs.scoring import write_scoring_responses, score_with_onnx
from txnrisk.models import attribution
from txnrisk.models.onnx import OnnxModel
from txnrisk.models.responses import with_feature_vector
from txnrisk.models.trees import ModelCard, TreeModel
from txnrisk.plans import inputs, scoring, scoring_sql
from txnrisk.sources import schemas
from txnrisk.sources.tables import create_local_dataframe, read_table


def brute_force_shapley(model, feature_values):
    """Compute exact Shapley values by evaluating the model on every feature subset."""
    nodes = {node["node_id"]: node for node in model.nodes.to_pylist()}
    names = model.card.feature_names
    subsets = np.arange(2 ** len(names))
    in_subset = {name: (subsets >> bit) & 1 == 1 for bit, name in enumerate(names)}

    def compute_subset_values(node):
        if node["is_leaf"]:
            return node["leaf_value"]
        left = nodes[node["left_id"]]
        right = nodes[node["right_id"]]
        left_values = compute_subset_values(left)
        right_values = compute_subset_values(right)
        branch_values = (
            left_values
            if float(np.float32(feature_values[node["feature_name"]]))
            < node["threshold"]
            else right_values
        )
        weighted_mean = (
            left["cover"] * left_values + right["cover"] * right_values
        ) / node["cover"]
        return np.where(in_subset[node["feature_name"]], branch_values, weighted_mean)

    margins = sum(
        compute_subset_values(root)
        for root in nodes.values()
        if root["node_depth"] == 0
    )
    weights = np.array(
        [1 / len(names) / math.comb(len(names) - 1, size) for size in range(len(names))]
    )
    sizes = np.bitwise_count(subsets)
    return [
        (
            (margins[in_subset[name]] - margins[~in_subset[name]])
            * weights[sizes[~in_subset[name]]]
        ).sum()
        for name in names
    ]


@pytest.fixture(scope="module")
def tiny_model(spark):
    """Build a model with one tree that splits twice on ``a``, one single-leaf tree and an unused feature."""
    nodes = [
        (10, 0, 0, False, "a", 1.0, 30, 20, 0.0, 10.0),
        (30, 0, 1, True, "", 0.0, 30, 30, -1.0, 3.0),
        (20, 0, 1, False, "b", 0.1, 21, 22, 0.0, 7.0),
        (21, 0, 2, True, "", 0.0, 21, 21, 0.5, 2.0),
        (22, 0, 2, False, "a", 3.0, 23, 24, 0.0, 5.0),
        (23, 0, 3, True, "", 0.0, 23, 23, 2.0, 4.0),
        (24, 0, 3, True, "", 0.0, 24, 24, -4.0, 1.0),
        (5, 1, 0, True, "", 0.0, 5, 5, 0.25, 10.0),
    ]
    rows = [(node_id, "tiny", *rest, 1.0) for node_id, *rest in nodes]
    nodes_table = (
        create_local_dataframe(spark, rows, schemas.MODEL_NODES)
        .drop("model_name")
        .toArrow()
    )
    return TreeModel(
        ModelCard("tiny", "1", ["unused", "a", "b"], ["word"]), -0.5, nodes_table
    )


@pytest.fixture(scope="module")
def vectors(spark):
    grid = [([9.0, a, b],) for a, b in product([0.0, 1.0, 3.0], [0.0, 0.1])]
    return create_local_dataframe(spark, grid, "features array<float>")


def test_value_at_threshold_takes_right_branch_before_and_after_reload(
    spark, tmp_path, tiny_model, vectors
):
    tiny_model.save(spark, str(tmp_path))
    loaded_model = TreeModel.load(spark, str(tmp_path), "tiny")
    assert loaded_model.card == tiny_model.card
    for model in (tiny_model, loaded_model):
        margins = [
            row["margin"]
            for row in collect_dicts(
                vectors.withColumn("margin", model.margin("features")), "features"
            )
        ]
        assert margins == [-1.25, -1.25, 0.25, 1.75, 0.25, -4.25]
    with pytest.raises(LookupError):
        TreeModel.load(spark, str(tmp_path), "other")


def test_shap_values_match_brute_force(tiny_model, vectors):
    rows = collect_dicts(
        vectors.withColumn(
            "values", attribution.shap_values_column(tiny_model, "features")
        )
    )
    for row in rows:
        feature_values = dict(
            zip(tiny_model.card.feature_names, row["features"], strict=True)
        )
        assert row["values"] == pytest.approx(
            brute_force_shapley(tiny_model, feature_values)
        )
    mean_abs_shap = np.abs([row["values"] for row in rows]).mean(axis=0)
    importance_df = attribution.compute_global_importance(vectors, tiny_model)
    assert collect_tuples(
        importance_df, "importance_rank", "feature", "mean_abs_shap"
    ) == [
        (1, "a", pytest.approx(mean_abs_shap[1])),
        (2, "b", pytest.approx(mean_abs_shap[2])),
        (3, "unused", 0),
    ]


def test_bin_shap_values_aggregates_by_feature_and_bin(tiny_model, vectors):
    names = tiny_model.card.feature_names
    expected = {}
    for row in collect_dicts(vectors):
        values = dict(zip(names, row["features"], strict=True))
        for name, shap_value in zip(
            names, brute_force_shapley(tiny_model, values), strict=True
        ):
            expected.setdefault((name, math.floor(shap_value)), []).append(values[name])
    bins_df = attribution.bin_shap_values(vectors, tiny_model, width=1.0)
    assert collect_tuples(bins_df, *bins_df.columns) == [
        (
            name,
            bin_start,
            bin_start + 1,
            len(values),
            min(values),
            pytest.approx(np.mean(values)),
            max(values),
        )
        for (name, bin_start), values in sorted(expected.items())
    ]


def test_beeswarm_counts_each_payment_once_per_feature(spark, small_data_dir):
    totals_df = (
        scoring.shap_beeswarm(spark, small_data_dir).groupBy("feature").sum("row_count")
    )
    assert (
        collect_tuples(totals_df, "sum(row_count)")
        == [(read_table(spark, small_data_dir, "payments").count(),)] * 16
    )


@pytest.fixture(scope="module")
def request_attributions(spark, data_dir):
    shap_by_request = {}
    for row in collect_dicts(scoring.shap_values(spark, data_dir)):
        shap_by_request.setdefault(row["request_id"], {})[row["feature"]] = row[
            "shap_value"
        ]
    return shap_by_request


def test_request_shap_values_match_brute_force_and_are_additive(
    spark, data_dir, request_attributions
):
    model = inputs.load_production_model(spark, data_dir)
    scored = run_sql(
        scoring_sql.predict_probability_sql(
            scoring_sql.SERVING_FEATURES, "request_id", "baseline"
        ),
        data_dir,
    )
    requests = scored.sort_by("probability").to_pylist()
    assert len(requests) == len(request_attributions)
    for request in (requests[0], requests[len(requests) // 2], requests[-1]):
        actual = [
            request_attributions[request["request_id"]][name]
            for name in model.card.feature_names
        ]
        assert actual == pytest.approx(brute_force_shapley(model, request), abs=1e-12)
    base_values = [
        math.log(row["probability"] / (1 - row["probability"]))
        - sum(request_attributions[row["request_id"]].values())
        for row in requests
    ]
    assert max(base_values) - min(base_values) < 1e-9


def test_explanations_list_top_three_features_by_absolute_shap(
    spark, data_dir, request_attributions
):
    model_card = inputs.load_production_model_card(spark, data_dir)
    predictions = {
        row["request_id"]: row
        for row in run_sql(scoring_sql.REQUEST_PREDICTIONS, data_dir).to_pylist()
    }
    explanations = collect_dicts(scoring.explain_transactions(spark, data_dir))
    assert (
        len({(row["request_id"], row["factor_rank"]) for row in explanations})
        == len(explanations)
        == 3 * len(predictions)
    )
    for row in explanations:
        shap_values, prediction = (
            request_attributions[row["request_id"]],
            predictions[row["request_id"]],
        )
        ranking = sorted(
            model_card.feature_names,
            key={name: -abs(value) for name, value in shap_values.items()}.get,
        )
        assert row["feature"] == ranking[row["factor_rank"] - 1]
        assert row["shap_value"] == round(shap_values[row["feature"]], 4)
        assert row["direction"].startswith("increases") == (
            shap_values[row["feature"]] > 0
        )
        assert (row["summary"], row["model_version"]) == (
            f"Score driven primarily by {ranking[0]}",
            model_card.version,
        )
        assert (row["fraud_probability"], row["risk_level"]) == (
            prediction["fraud_probability"],
            prediction["risk_level"],
        )


def test_global_importance_is_mean_absolute_shap_over_all_payments(
    spark, small_data_dir
):
    model = inputs.load_production_model(spark, small_data_dir)
    features_df = with_feature_vector(
        spark.createDataFrame(run_sql(scoring_sql.TRAINING_FEATURES, small_data_dir)),
        model.card,
    )
    shap_values = (
        attribution.explode_shap_values(features_df, model)
        .toPandas()
        .set_index("feature")["shap_value"]
    )
    expected = shap_values.abs().groupby("feature").mean().sort_values(ascending=False)
    actual = collect_dicts(
        scoring.global_shap_importance(spark, small_data_dir), "importance_rank"
    )
    assert [row["feature"] for row in actual] == list(expected.index)
    assert [row["mean_abs_shap"] for row in actual] == pytest.approx(list(expected))


def test_onnx_scores_match_tree_model_scores(spark, tmp_path, data_dir):
    scored = run_sql(
        scoring_sql.predict_probability_sql(
            scoring_sql.SERVING_FEATURES, "request_id", "candidate"
        ),
        data_dir,
    )
    expected = {row["request_id"]: row["probability"] for row in scored.to_pylist()}
    (tmp_path / "model.onnx").write_bytes(
        OnnxModel.load(spark, data_dir, "candidate").content
    )
    input_dfs = (
        read_table(spark, data_dir, name)
        for name in ("score_requests", "velocity_store")
    )
    file_scores_df = score_with_onnx(
        *input_dfs,
        str(tmp_path / "model.onnx"),
        inputs.load_production_model_card(spark, data_dir),
    )
    for scores_df in (file_scores_df, scoring.onnx_batch_score(spark, data_dir)):
        assert dict(
            collect_tuples(scores_df, "request_id", "fraud_probability")
        ) == pytest.approx(expected, abs=1e-5)


def test_invalid_requests_are_quarantined_with_error_reason(
    spark, tmp_path, small_data_dir
):
    valid_request = {
        "transaction_id": "",
        "user_id": "new",
        "ts_text": "2026-01-10T23:00:00+05:30",
        "amount": -5.0,
    }
    valid_request |= {"merchant_cat": "unheard of", "country": ""}
    cases = [
        {},
        {"country": None},
        {"amount": float("nan")},
        {"amount": float("inf")},
        {"ts_text": "2026-01-10"},
    ]
    requests = [
        {"request_id": i, **valid_request, **overrides}
        for i, overrides in enumerate(cases)
    ]
    input_dfs = table(spark, schemas.SCORE_REQUESTS, requests), table(
        spark, schemas.VELOCITY_STORE, []
    )
    model = inputs.load_production_model(spark, small_data_dir)

    (response,) = collect_dicts(
        write_scoring_responses(*input_dfs, model, str(tmp_path), explain=True)
    )
    assert (response["request_id"], len(response["explanation"]["top_factors"])) == (
        0,
        3,
    )
    errors = collect_tuples(
        spark.read.parquet(str(tmp_path / "invalid_requests")), "request_id", "fault"
    )
    assert errors == [
        (1, "missing_field"),
        (2, "bad_amount"),
        (3, "bad_amount"),
        (4, "bad_time"),
    ]
