"""Data drift and training-serving skew queries, based on the population stability index (PSI)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnrisk.functions.numbers import parse_plain_number
from txnrisk.jobs.drift import check_drift, build_training_baseline
from txnrisk.models.payment_features import PAYMENT_FEATURES
from txnrisk.operators import drift
from txnrisk.operators.drift import DriftBaseline, unpivot_features
from txnrisk.operators.velocity import with_point_in_time_signals
from txnrisk.plans import inputs
from txnrisk.sources.tables import read_table
from txnrisk.sources.workspace import materialize, new_output_path


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monitored feature's PSI over the last hour and flag drift that warrants retraining."""
    payments, now = inputs.load_payments_with_max_time(spark, data_dir)
    return check_drift(
        payments,
        read_table(spark, data_dir, "drift_samples"),
        now,
        new_output_path(spark, "drift_report"),
    )


def psi_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each monitored feature's trailing one-hour PSI at 30-minute intervals over the payment history."""
    signals_df = with_point_in_time_signals(read_table(spark, data_dir, "payments"))
    baseline = build_training_baseline(read_table(spark, data_dir, "drift_samples"))
    return baseline.over_time(
        unpivot_features(signals_df, drift.MONITORED_FEATURES, keep=["event_ts"])
    )


def psi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and maximum PSI per feature, plus the highest latest PSI across all features."""
    return drift.build_drift_dashboard(psi_over_time(spark, data_dir))


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and peak of each episode in which a feature's PSI stayed above the alert threshold."""
    return drift.find_drift_episodes(psi_over_time(spark, data_dir))


def dataset_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PSI of the amounts in the import files against the stored payment amounts."""
    stored_df = unpivot_features(read_table(spark, data_dir, "payments"), ["amount"])
    lines_df = (
        read_table(spark, data_dir, "payment_imports")
        .select("line_id", "amount_text")
        .distinct()
    )
    imported_df = lines_df.select(
        parse_plain_number(col("amount_text"), "double").alias("amount")
    )
    drift_df = DriftBaseline.fit(stored_df, ["amount"]).compare(
        unpivot_features(imported_df, ["amount"])
    )
    return drift_df.select("expected_count", "actual_count", "psi", "status")


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the training and serving distributions of each model feature by mean and PSI."""
    model_card = inputs.load_production_model_card(spark, data_dir)
    training_df = materialize(
        inputs.load_payment_features(spark, data_dir, model_card).select(
            *PAYMENT_FEATURES
        )
    )
    baseline = DriftBaseline.fit(
        unpivot_features(training_df, PAYMENT_FEATURES), PAYMENT_FEATURES
    )
    skew_df = baseline.compare(
        unpivot_features(
            inputs.load_request_features(spark, data_dir, model_card), PAYMENT_FEATURES
        )
    )
    return skew_df.selectExpr(
        "feature",
        "expected_mean AS training_mean",
        "actual_mean AS serving_mean",
        "psi",
        "status",
    )
