import json
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.support import (
    parse_utc,
    make_payment,
    make_payments_df,
    collect_dicts,
    collect_tuples,
)
from txnrisk import cli
from txnrisk.functions.clock import HOUR
from txnrisk.jobs.promotion import ModelComparison, load_current_model
from txnrisk.models.trees import ModelCard, rank_features_by_gain
from txnrisk.operators.feature_store import METRIC_COLUMNS
from txnrisk.sources import files
from txnrisk.sources.tables import create_local_dataframe

CARD = ModelCard("trial", "1", ["x", "y"])


def make_labelled_grid_df(spark, label_expr):
    grid_df = spark.range(1600, numPartitions=1).selectExpr(
        "float(id % 40) AS x", "float(id DIV 40) AS y"
    )
    return grid_df.selectExpr(
        "array(x, y) AS features", f"int({label_expr}) AS is_fraud"
    )


def assert_stratified_folds(scores_df):
    fold_sizes = Counter(collect_tuples(scores_df, "is_fraud", "fold"))
    for label in (0, 1):
        counts = [fold_sizes[label, fold] for fold in range(1, 6)]
        assert 0 < min(counts) >= max(counts) - 1


@pytest.mark.parametrize(
    ("candidate", "promote"), [(0.6, True), (0.49, True), (0.489, False), (None, False)]
)
def test_promotion_tolerates_small_auprc_regression(candidate, promote):
    assert ModelComparison.of(candidate, 0.5).promote is promote


def make_export(spark, holdout_fraud_country):
    """Build 20 days of payments, with fraud from BR for the first 15 and ``holdout_fraud_country`` for the last 5."""
    rows = []
    for age_hours in range(480):
        country = "BR" if age_hours % 6 == 0 else "SG"
        fraud_country = holdout_fraud_country if age_hours <= 120 else "BR"
        rows.append(
            make_payment(
                "ana",
                parse_utc("12:00") - age_hours * HOUR,
                country=country,
                is_fraud=int(country == fraud_country),
            )
        )
    return make_payments_df(spark, rows).withColumns(
        dict.fromkeys(METRIC_COLUMNS, lit(1))
    )


def test_model_trained_on_csv_export_is_promoted_and_served(
    spark, small_data_dir, tmp_path
):
    export_dir, release_dir, output_dir = (
        str(tmp_path / name) for name in ("export", "release", "answers")
    )
    registry_args = ["--registry", str(tmp_path / "registry")]
    files.write_csv(make_export(spark, "BR"), export_dir)
    cli.main(["promote", "--model", small_data_dir, "baseline", *registry_args])
    cli.main(
        ["release", "--export", export_dir, "--output", release_dir, *registry_args]
    )
    cli.main(
        ["score", "--data", small_data_dir, "--output", output_dir, *registry_args]
    )
    model_args = [
        "--candidate",
        release_dir,
        "candidate",
        "--baseline",
        small_data_dir,
        "baseline",
    ]
    cli.main(
        [
            "compare",
            *model_args,
            "--holdout",
            export_dir,
            "--no-multiline",
            "--report",
            str(tmp_path / "again.json"),
        ]
    )

    assert json.loads((tmp_path / "again.json").read_text())["candidate_auprc"] == 1
    requests_df = spark.read.parquet(f"{small_data_dir}/score_requests.parquet")
    responses = collect_dicts(
        spark.read.parquet(f"{output_dir}/responses").join(requests_df, "request_id")
    )
    assert responses and all(
        (row["fraud_probability"] > 0.5) == (row["country"] == "BR")
        for row in responses
    )


def test_features_are_ranked_by_mean_gain(spark):
    nodes = [
        ("m", "a", 9.0, False),
        ("m", "a", 1.0, False),
        ("m", "c", 6.0, False),
        ("m", "b", 6.0, False),
    ]
    schema = "model_name string, feature_name string, gain double, is_leaf boolean"
    ranked_df = rank_features_by_gain(
        create_local_dataframe(spark, [*nodes, ("m", "", 99.0, True)], schema), top=2
    )
    assert collect_tuples(ranked_df, "gain_rank", "feature_name", "mean_gain") == [
        (1, "b", 6.0),
        (2, "c", 6.0),
    ]
