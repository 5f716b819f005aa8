"""Inference queries for the deployed models: features, predictions and explanations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from txnrisk.jobs.scoring import write_scoring_responses, score_with_onnx
from txnrisk.jobs.training import CANDIDATE
from txnrisk.models import attribution, trees
from txnrisk.models.onnx import OnnxModel
from txnrisk.models.payment_features import PAYMENT_FEATURES
from txnrisk.models.responses import with_feature_vector, with_prediction
from txnrisk.operators.conform import PAYMENT_KEY
from txnrisk.plans.inputs import (
    load_payment_features,
    load_production_model_card,
    load_production_model,
    load_request_features,
)
from txnrisk.sources.tables import read_table, repartition_if_few_files, stream_table
from txnrisk.sources.workspace import new_output_path
from txnrisk.streaming.features import velocity_table
from txnrisk.streaming.runner import run
from txnrisk.streaming.scoring import (
    ScoringTables,
    start_live_scoring_streams,
    start_scoring_stream,
)

_PREDICTION_COLUMNS = ("fraud_probability", "risk_level")


def _load_requests_and_windows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "score_requests"), read_table(
        spark, data_dir, "velocity_store"
    )


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment model's training set: the label and 16 features for each payment."""
    features = load_payment_features(
        spark, data_dir, load_production_model_card(spark, data_dir)
    )
    return features.select(*PAYMENT_KEY, "is_fraud", *PAYMENT_FEATURES)


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 16 model input features for each valid request."""
    return load_request_features(
        spark, data_dir, load_production_model_card(spark, data_dir)
    ).select("request_id", *PAYMENT_FEATURES)


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fraud probability and risk level for each valid request, quarantining invalid requests."""
    model = load_production_model(spark, data_dir)
    output_dir = new_output_path(spark, "score_transactions")
    return write_scoring_responses(
        *_load_requests_and_windows(spark, data_dir), model, output_dir
    )


def explain_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request and return its top three contributing features, one row per feature."""
    model = load_production_model(spark, data_dir)
    output_dir = new_output_path(spark, "explain_transactions")
    responses = write_scoring_responses(
        *_load_requests_and_windows(spark, data_dir), model, output_dir, explain=True
    )
    factors = responses.select(
        "*", posexplode("explanation.top_factors").alias("position", "factor")
    )
    rank = (col("position") + 1).alias("factor_rank")
    return factors.select(
        "request_id",
        rank,
        "factor.*",
        *_PREDICTION_COLUMNS,
        "explanation.summary",
        "explanation.model_version",
    )


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's SHAP value, in log-odds, for each valid request."""
    model = load_production_model(spark, data_dir)
    return attribution.explode_shap_values(
        repartition_if_few_files(load_request_features(spark, data_dir, model.card)),
        model,
        "request_id",
    )


def global_shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the production model's features by global SHAP importance over all stored payments."""
    model = load_production_model(spark, data_dir)
    return attribution.compute_global_importance(
        with_feature_vector(
            load_payment_features(spark, data_dir, model.card), model.card
        ),
        model,
    )


def shap_beeswarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the SHAP values of all stored payments to show which feature values raise or lower the score."""
    model = load_production_model(spark, data_dir)
    return attribution.bin_shap_values(
        with_feature_vector(
            load_payment_features(spark, data_dir, model.card), model.card
        ),
        model,
    )


def top_feature_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features of each deployed model by mean split gain."""
    return trees.rank_features_by_gain(read_table(spark, data_dir, "model_nodes"))


def score_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill production model predictions for all stored payments, using point-in-time features."""
    model = load_production_model(spark, data_dir)
    return with_prediction(
        load_payment_features(spark, data_dir, model.card), model
    ).select(*PAYMENT_KEY, "user_id", *_PREDICTION_COLUMNS)


def onnx_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request with the candidate model's ONNX export."""
    model = OnnxModel.load(spark, data_dir, CANDIDATE)
    model_card = trees.ModelCard.load(spark, data_dir, CANDIDATE)
    return score_with_onnx(
        *_load_requests_and_windows(spark, data_dir), model, model_card
    )


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream into the response and high-risk alert tables, and return the responses."""
    output_dir = new_output_path(spark, "score_stream")
    tables = ScoringTables.in_folder(spark, output_dir)
    model = load_production_model(spark, data_dir)
    requests = stream_table(spark, data_dir, "score_requests")
    windows = read_table(spark, data_dir, "velocity_store")
    run(
        start_scoring_stream(
            requests, windows, model, tables, f"{output_dir}/checkpoint", live=False
        )
    )
    return tables.responses.read().select(
        "request_id", "transaction_id", *_PREDICTION_COLUMNS
    )


def live_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream against velocity windows updated from the topic, reporting the window each request used."""
    output_dir = new_output_path(spark, "live_score_stream")
    tables = ScoringTables.in_folder(spark, output_dir)
    model = load_production_model(spark, data_dir)
    windows = velocity_table(spark, f"{output_dir}/windows")
    windows.load(read_table(spark, data_dir, "velocity_store"))
    messages, requests = (
        stream_table(spark, data_dir, name)
        for name in ("txn_messages", "score_requests")
    )
    run(
        *start_live_scoring_streams(
            messages,
            requests,
            windows,
            model,
            tables,
            f"{output_dir}/checkpoint",
            live=False,
        )
    )
    return tables.responses.read()
