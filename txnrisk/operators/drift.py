"""Drift detection using the population stability index (PSI) over equal-width bins of the expected range.

Expected and actual data are passed as ``(feature, value)`` rows and reduced to bin counts before any shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    expr,
    lit,
    log,
    max_by,
    when,
    zip_with,
)

from txnrisk.functions.clock import HOUR, MINUTE, shift_timestamp
from txnrisk.functions.numbers import finite
from txnrisk.operators.alerts import find_alert_episodes
from txnrisk.operators.timeline import compute_sliding_counts
from txnrisk.sources.tables import create_local_dataframe
from txnrisk.sources.workspace import materialize

MONITORED_FEATURES = ("amount", "txn_count_10m", "velocity_ratio")

# PSI settings: number of bins, the proportion substituted for an empty bin, and the severity thresholds.
NUM_BINS = 10
EMPTY_BIN_SHARE = 1e-6
MODERATE_DRIFT_THRESHOLD = 0.1
MAJOR_DRIFT_THRESHOLD = 0.2

# Each check's lookback window, the interval between checks, and how long a breach is pending before its alert fires.
CHECK_WINDOW = HOUR
CHECK_INTERVAL = 30 * MINUTE
ALERT_PENDING_PERIOD = 5 * MINUTE


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot feature columns into ``(feature, value)`` rows."""
    return df.unpivot(
        list(keep),
        [col(name).cast("double").alias(name) for name in features],
        "feature",
        "value",
    )


def drift_status(psi: Column) -> Column:
    """Return the severity label for a PSI value, or null if the PSI is null."""
    return (
        when(psi < MODERATE_DRIFT_THRESHOLD, "STABLE")
        .when(psi < MAJOR_DRIFT_THRESHOLD, "MODERATE DRIFT")
        .when(psi >= MAJOR_DRIFT_THRESHOLD, "MAJOR DRIFT")
    )


def needs_retraining(psi: Column) -> Column:
    """Return whether the PSI triggers an alert. A value exactly at the threshold is major drift but does not alert."""
    return psi > MAJOR_DRIFT_THRESHOLD


def _filter_finite_values(values_df: DataFrame) -> DataFrame:
    return values_df.where(finite(col("value")).isNotNull())


def _with_bin_index(
    values_df: DataFrame, ranges_df: DataFrame, num_bins: int
) -> DataFrame:
    """Add ``bin``, the number of inner bin edges at or below the value. The outer bins are unbounded."""
    bin_index_sql = " + ".join(
        f"int(value >= low + {edge} * width)" for edge in range(1, num_bins)
    )
    edges_df = broadcast(ranges_df.select("feature", "low", "width"))
    return (
        _filter_finite_values(values_df)
        .join(edges_df, "feature")
        .withColumn("bin", expr(bin_index_sql))
    )


def _histogram_aggregates(prefix: str, num_bins: int) -> list[Column]:
    counts = expr(
        f"array({', '.join(f'count_if(bin = {index})' for index in range(num_bins))})"
    )
    return [
        counts.alias(prefix),
        F.count("*").alias(f"{prefix}_count"),
        avg("value").alias(f"{prefix}_mean"),
    ]


def _psi() -> Column:
    def bin_share(count: Column, total_col: str) -> Column:
        return when(count > 0, count / col(total_col)).otherwise(EMPTY_BIN_SHARE)

    def psi_term(expected: Column, actual: Column) -> Column:
        expected_share = bin_share(expected, "expected_count")
        actual_share = bin_share(actual, "actual_count")
        return (actual_share - expected_share) * log(actual_share / expected_share)

    return aggregate(
        zip_with("expected", "actual", psi_term), lit(0.0), lambda acc, term: acc + term
    )


@dataclass(frozen=True)
class DriftBaseline:
    """Reference histograms: the bins and expected counts, with one row per feature passed to ``fit``."""

    table: DataFrame
    bins: int

    @classmethod
    def fit(
        cls, expected_df: DataFrame, features: Sequence[str], bins: int = NUM_BINS
    ) -> Self:
        """Fit in two passes: find each feature's range, padded by 0.5 if it is constant, then count values per bin."""
        values_df = expected_df.where(col("feature").isin(*features))
        padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
        low = F.min("value") - padding
        high = F.max("value") + padding
        ranges_df = (
            _filter_finite_values(values_df)
            .groupBy("feature")
            .agg(low.alias("low"), ((high - low) / bins).alias("width"))
        )
        counts_df = (
            _with_bin_index(values_df, ranges_df, bins)
            .groupBy("feature", "low", "width")
            .agg(*_histogram_aggregates("expected", bins))
        )
        features_df = create_local_dataframe(
            expected_df.sparkSession, [(name,) for name in features], "feature string"
        )
        return cls(materialize(features_df.join(counts_df, "feature", "left")), bins)

    def compare(self, actual_df: DataFrame) -> DataFrame:
        """Return each feature's expected and actual counts and means, and ``psi`` (null if either side is empty)."""
        counts_df = (
            _with_bin_index(actual_df, self.table, self.bins)
            .groupBy("feature")
            .agg(*_histogram_aggregates("actual", self.bins))
        )
        joined_df = self.table.join(counts_df, "feature", "left").fillna(
            0, ["expected_count", "actual_count"]
        )
        return joined_df.select(
            "feature",
            "expected_count",
            "actual_count",
            "expected_mean",
            "actual_mean",
            _psi().alias("psi"),
        ).withColumn("status", drift_status(col("psi")))

    def over_time(self, actual_df: DataFrame, time_col: str = "event_ts") -> DataFrame:
        """Compute the PSI every 30 minutes over a one-hour sliding window, skipping empty windows."""
        bin_conditions = {
            f"bin_{index}": col("bin") == index for index in range(self.bins)
        }
        binned_df = _with_bin_index(actual_df, self.table, self.bins)
        count_conditions = {"actual_count": lit(True), **bin_conditions}
        counts_df = compute_sliding_counts(
            binned_df,
            time_col,
            CHECK_WINDOW,
            CHECK_INTERVAL,
            count_conditions,
            keys=["feature"],
        )
        baseline_df = broadcast(self.table.where("expected_count > 0"))
        joined_df = counts_df.withColumn("actual", array(*bin_conditions)).join(
            baseline_df, "feature"
        )
        return joined_df.select(
            "feature",
            col("window_end").alias("check_ts"),
            "actual_count",
            _psi().alias("psi"),
        )


def build_drift_dashboard(psi_df: DataFrame) -> DataFrame:
    """Return each feature's latest and maximum PSI, along with the highest latest PSI across all features."""
    summary_df = materialize(
        psi_df.groupBy("feature").agg(
            F.max("check_ts").alias("last_check_ts"),
            max_by("psi", "check_ts").alias("last_psi"),
            F.max("psi").alias("max_psi"),
        )
    )
    return summary_df.withColumn(
        "current_max_psi", summary_df.agg(F.max("last_psi")).scalar()
    )


def find_drift_episodes(psi_df: DataFrame) -> DataFrame:
    """Find episodes of PSI above the threshold. A reading applies until the next check, so every episode fires."""
    aggregates = F.count("*").alias("readings"), F.max("psi").alias("peak_psi")
    episodes_df = find_alert_episodes(
        psi_df, ["feature"], "check_ts", needs_retraining(col("psi")), *aggregates
    )
    fired_at = shift_timestamp("pending_at", ALERT_PENDING_PERIOD).alias("fired_at")
    return episodes_df.select(
        "feature", "pending_at", fired_at, "resolved_at", "readings", "peak_psi"
    )
