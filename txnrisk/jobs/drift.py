"""Periodic feature drift check on recent payments."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txnrisk.operators.drift import (
    CHECK_WINDOW,
    MONITORED_FEATURES,
    DriftBaseline,
    unpivot_features,
    needs_retraining,
)
from txnrisk.operators.velocity import compute_recent_signals
from txnrisk.sources.batch_tables import KeyedTable
from txnrisk.sources.workspace import materialize

logger = logging.getLogger(__name__)


def build_training_baseline(samples: DataFrame) -> DriftBaseline:
    """Fit the drift baseline for the monitored features from samples saved at training time."""
    return DriftBaseline.fit(
        samples.selectExpr("feature_name AS feature", "sample_value AS value"),
        MONITORED_FEATURES,
    )


def drift_metrics_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of population stability index (PSI) values, keyed by feature and check timestamp."""
    return KeyedTable(
        spark,
        path,
        "feature string, check_ts timestamp, psi double",
        key=("feature", "check_ts"),
    )


def check_drift(
    payments: DataFrame, samples: DataFrame, now: datetime, output_dir: str
) -> DataFrame:
    """Compare the last hour of payments with the baseline and return one row per feature that has a baseline.

    Non-null PSI values are upserted into the ``metrics`` table under ``output_dir``. Those that call for retraining
    are also upserted into ``retraining_alerts``. Successive checks can share the same directory.
    """
    spark = payments.sparkSession
    actual_df = unpivot_features(
        compute_recent_signals(payments, now, CHECK_WINDOW), MONITORED_FEATURES
    )
    comparison_df = (
        build_training_baseline(samples).compare(actual_df).where("expected_count > 0")
    )
    alert = needs_retraining(col("psi")).alias("alert")
    report_df = materialize(
        comparison_df.select(
            "feature", "expected_count", "actual_count", "psi", "status", alert
        )
    )

    metrics_df = report_df.where(col("psi").isNotNull()).withColumn(
        "check_ts", lit(now)
    )
    drift_metrics_table(spark, f"{output_dir}/metrics").upsert(metrics_df)
    if drifted_features := dict(
        metrics_df.where("alert").select("feature", "psi").collect()
    ):
        drift_metrics_table(spark, f"{output_dir}/retraining_alerts").upsert(
            metrics_df.where("alert")
        )
        logger.warning("Retraining is due; drift indexes: %s", drifted_features)
    return report_df
