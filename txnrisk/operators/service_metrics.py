"""Dashboard metrics and alert rules for the scoring service, computed from its request log."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    window,
)

from txnrisk.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    interval_text,
    to_micros,
    truncate_to_period,
    shift_timestamp,
)
from txnrisk.functions.risk import HIGH_RISK_THRESHOLD, is_alert
from txnrisk.operators.alerts import find_alert_episodes
from txnrisk.operators.quantiles import compute_summary_stats
from txnrisk.operators.ranking import average_precision
from txnrisk.operators.running import RunningAggregate, with_running_aggregates
from txnrisk.operators.timeline import compute_sliding_counts, compute_sliding_sums
from txnrisk.sources.workspace import materialize

METRIC_WINDOW = 5 * MINUTE
METRIC_STEP = 15 * SECOND
NUM_SCORE_BUCKETS = 10

# Inclusive upper bounds of the latency histogram buckets; an overflow bucket holds all slower requests.
LATENCY_BOUNDS_MS = (5, 10, 15, 20, 25, 30, 50, 100)
LATENCY_PERCENTILES = (50, 95, 99)

_SKETCH_ACCURACY = 10_000


class RatioAlertRule(NamedTuple):
    """A rule that fires when over ``percent`` % of requests matching ``among`` meet ``condition`` for duration ``hold``."""

    name: str
    severity: str
    condition: str
    among: str
    percent: int
    hold: timedelta


# Paging rules: over 1% of responses slower than 20 ms, or over 5% of requests scored as high risk.
SERVICE_ALERT_RULES = (
    RatioAlertRule(
        "HighInferenceLatency",
        "warning",
        "latency_ms > 20",
        "latency_ms IS NOT NULL",
        1,
        2 * MINUTE,
    ),
    RatioAlertRule(
        "FraudRateSpike",
        "critical",
        f"score > {HIGH_RISK_THRESHOLD}D",
        "true",
        5,
        3 * MINUTE,
    ),
)


def _count_per_window(
    request_log: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    return compute_sliding_counts(
        request_log, "scored_at", METRIC_WINDOW, METRIC_STEP, conditions
    )


def _traffic_aggregates() -> list[Column]:
    return [
        count("*").alias("requests"),
        count_if(is_alert(col("score"))).alias("alerts"),
    ]


def _alert_rate() -> Column:
    return (100 * col("alerts") / col("requests")).alias("alert_rate_pct")


def compute_traffic_totals(request_log: DataFrame) -> DataFrame:
    """Compute per-minute request and alert counts, with per-second rates and cumulative totals."""
    per_minute_df = materialize(
        request_log.groupBy(
            truncate_to_period("scored_at", MINUTE).alias("minute_start")
        ).agg(*_traffic_aggregates())
    )
    counters = ("requests", "alerts")
    rates = per_minute_df.withColumns(
        {f"{name}_per_second": col(name) / MINUTE.total_seconds() for name in counters}
    )
    return with_running_aggregates(
        rates,
        [],
        ["minute_start"],
        {f"{name}_total": RunningAggregate(F.sum, col(name)) for name in counters},
    )


def compute_traffic_per_step(request_log: DataFrame) -> DataFrame:
    """Count ``requests`` and ``alerts`` in the 15 seconds from each ``step_start``, for batch or streaming input."""
    step_counts = request_log.groupBy(
        window("scored_at", interval_text(METRIC_STEP))
    ).agg(*_traffic_aggregates())
    return step_counts.select(
        col("window.start").alias("step_start"), "requests", "alerts"
    )


def compute_alert_rate_from_steps(step_counts: DataFrame) -> DataFrame:
    """Compute the sliding alert rate from the output of ``compute_traffic_per_step``."""
    windows = compute_sliding_sums(
        step_counts, "step_start", METRIC_WINDOW, METRIC_STEP, ["requests", "alerts"]
    )
    return windows.select("*", _alert_rate())


def compute_alert_rate(request_log: DataFrame) -> DataFrame:
    """Compute the percentage of requests that raise an alert in each five-minute sliding window."""
    return compute_alert_rate_from_steps(compute_traffic_per_step(request_log))


def compute_score_histogram(request_log: DataFrame) -> DataFrame:
    """Compute a cumulative score histogram with buckets of width 0.1 for each five-minute sliding window."""
    bucket_conditions = {
        f"up_to_{bucket}": col("score") <= bucket / NUM_SCORE_BUCKETS
        for bucket in range(1, NUM_SCORE_BUCKETS + 1)
    }
    windows = _count_per_window(
        request_log.where(col("score").isNotNull()), bucket_conditions
    )
    bucket = col("position") + 1
    return windows.select(
        "window_end",
        posexplode(array(*bucket_conditions)).alias("position", "cumulative_count"),
    ).select(
        "window_end",
        bucket.alias("bucket"),
        (bucket / NUM_SCORE_BUCKETS).alias("upper_bound"),
        "cumulative_count",
        (col("cumulative_count") / METRIC_WINDOW.total_seconds()).alias("per_second"),
    )


def _histogram_percentile(percent: int) -> Column:
    """Interpolate within the first bucket that reaches the target rank. Counts are scaled by 100 to keep ranks exact."""
    rank = col("latency_count") * percent
    estimates, lower, previous_count = [], 0, lit(0)
    for upper in LATENCY_BOUNDS_MS:
        cumulative_count = col(f"up_to_{upper}") * 100
        bucket_fraction = try_divide(
            rank - previous_count, cumulative_count - previous_count
        )
        estimates.append(
            when(cumulative_count >= rank, lower + (upper - lower) * bucket_fraction)
        )
        lower, previous_count = upper, cumulative_count
    return coalesce(*estimates, lit(float(LATENCY_BOUNDS_MS[-1]))).alias(
        f"p{percent}_ms"
    )


def compute_latency_quantiles(request_log: DataFrame) -> DataFrame:
    """Estimate median and tail latency per five-minute sliding window from the service's histogram buckets."""
    bucket_conditions = {
        f"up_to_{bound}": col("latency_ms") <= bound for bound in LATENCY_BOUNDS_MS
    }
    windows = _count_per_window(
        request_log.where(col("latency_ms").isNotNull()),
        {"latency_count": lit(True), **bucket_conditions},
    )
    return windows.select(
        "window_end", "latency_count", *map(_histogram_percentile, LATENCY_PERCENTILES)
    )


def compute_hourly_latency(request_log: DataFrame) -> DataFrame:
    """Estimate hourly median and tail latency from a mergeable sketch of the raw values, within 0.01% rank error."""
    sketch = percentile_approx(
        "latency_ms",
        [percent / 100 for percent in LATENCY_PERCENTILES],
        _SKETCH_ACCURACY,
    )
    hourly_df = (
        request_log.where(col("latency_ms").isNotNull())
        .groupBy(truncate_to_period("scored_at", HOUR).alias("hour_start"))
        .agg(count("*").alias("latency_count"), sketch.alias("levels"))
    )
    percentiles = (
        col("levels")[index].alias(f"p{percent}_ms")
        for index, percent in enumerate(LATENCY_PERCENTILES)
    )
    return hourly_df.select("hour_start", "latency_count", *percentiles)


def compute_rolling_precision(request_log: DataFrame) -> DataFrame:
    """Compute the precision of labelled alerts in one-hour windows sliding every minute."""
    alert = is_alert(col("score"))
    conditions = {
        "alerts": alert,
        "labelled_alerts": alert & col("is_fraud").isNotNull(),
        "true_alerts": alert & (col("is_fraud") == 1),
    }
    windows = compute_sliding_counts(request_log, "scored_at", HOUR, MINUTE, conditions)
    return windows.withColumn("precision", try_divide("true_alerts", "labelled_alerts"))


def evaluate_alert_rules(
    request_log: DataFrame, rules: Sequence[RatioAlertRule] = SERVICE_ALERT_RULES
) -> DataFrame:
    """Evaluate the rules every 15 seconds over the preceding five minutes and return the alerts that fire."""
    conditions, rule_results = {}, []
    for index, rule in enumerate(rules):
        hits_column = f"hits_{index}"
        total_column = f"calls_{index}"
        conditions |= {
            hits_column: expr(rule.among) & expr(rule.condition),
            total_column: expr(rule.among),
        }
        rule_results.append(
            struct(
                lit(rule.name).alias("alert_name"),
                lit(rule.severity).alias("severity"),
                lit(to_micros(rule.hold)).alias("hold"),
                coalesce(
                    col(hits_column) * 100 > col(total_column) * rule.percent,
                    lit(False),
                ).alias("breached"),
            )
        )
    # A check with no data evaluates to false, so each window also emits the next check to ensure it has a row.
    check_timestamps = explode(
        array(col("window_end"), shift_timestamp("window_end", METRIC_STEP))
    )
    is_current_window = col("check_ts") == col("window_end")
    checks = (
        _count_per_window(request_log, conditions)
        .withColumn("check_ts", check_timestamps)
        .groupBy("check_ts")
        .agg(
            *(
                F.sum(when(is_current_window, col(name))).alias(name)
                for name in conditions
            )
        )
        .select("check_ts", inline(array(*rule_results)))
    )
    last_check = F.max("check_ts").alias("last_check")
    episodes = find_alert_episodes(
        checks,
        ["alert_name", "severity", "hold"],
        "check_ts",
        col("breached"),
        last_check,
    )
    candidate_alerts = episodes.withColumn(
        "fired_at", timestamp_micros(unix_micros("pending_at") + col("hold"))
    )
    return candidate_alerts.where("fired_at <= last_check").select(
        "alert_name", "severity", "pending_at", "fired_at", "resolved_at"
    )


def compare_backends(request_log: DataFrame) -> DataFrame:
    """Compute traffic, alert rate, exact p99 latency and average precision per backend."""
    routed_df = request_log.where(col("backend").isNotNull())
    return (
        routed_df.groupBy("backend")
        .agg(*_traffic_aggregates())
        .join(
            compute_summary_stats(
                routed_df, ["backend"], "latency_ms", {"p99_latency_ms": 0.99}
            ),
            "backend",
            "left",
        )
        .join(average_precision(routed_df, keys=["backend"]), "backend", "left")
        .select(
            "backend",
            "requests",
            "alerts",
            _alert_rate(),
            "p99_latency_ms",
            "average_precision",
        )
    )
