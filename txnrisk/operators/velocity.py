"""Velocity signals that compare a user's recent activity with their historical baseline."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    stddev_samp,
    struct,
    try_divide,
    unix_micros,
    when,
)

from txnrisk.functions.clock import DAY, HOUR, SECOND, to_micros, periods_since_epoch
from txnrisk.functions.numbers import to_indicator
from txnrisk.operators.baselines import (
    HISTORY_WINDOW,
    HISTORY_GAP,
    aggregate_daily_history,
)
from txnrisk.operators.joins import LookupTable
from txnrisk.operators.rollups import VELOCITY_WINDOW, mean_amount
from txnrisk.operators.running import RunningAggregate, with_running_aggregates
from txnrisk.operators.timeline import filter_lookback
from txnrisk.operators.trailing import Distinct, Total, with_trailing

WINDOWS_PER_DAY = DAY // VELOCITY_WINDOW

# Per-payment statistics cover 25 hours so that payments in the last hour have a full day of history.
ANALYSIS_LOOKBACK = 25 * HOUR

_RECENT_METRIC_COLUMNS = (
    "txn_count_10m",
    "total_amount_10m",
    "unique_merchants_10m",
    "unique_countries_10m",
)


class BurstThresholds(NamedTuple):
    """Ratio thresholds above which a ten-minute window is flagged as a burst."""

    velocity_ratio: int
    amount_spike_ratio: int


BURST_THRESHOLDS = BurstThresholds(velocity_ratio=10, amount_spike_ratio=5)


def compute_recent_activity(payments: DataFrame, now: datetime) -> DataFrame:
    """Compute per-user count, amounts, and distinct merchants, countries and devices over the last ten minutes."""
    return (
        filter_lookback(payments, now, VELOCITY_WINDOW)
        .groupBy("user_id")
        .agg(
            count("*").alias("txn_count_10m"),
            F.sum("amount").alias("total_amount_10m"),
            mean_amount().alias("avg_amount_10m"),
            F.max("amount").alias("max_amount_10m"),
            count_distinct("merchant_id").alias("unique_merchants_10m"),
            count_distinct("country").alias("unique_countries_10m"),
            count_distinct("device_id").alias("unique_devices_10m"),
        )
    )


def _ratio_exceeds(numerator: Column, denominator: Column, threshold: int) -> Column:
    """Flag ratios above ``threshold``. Avoids division so that a ratio exactly at the threshold is never flagged."""
    return to_indicator(
        when(denominator > 0, numerator > denominator * threshold).when(
            denominator < 0, numerator < denominator * threshold
        )
    )


def _with_baseline_ratios(
    metrics_df: DataFrame, thresholds: BurstThresholds
) -> DataFrame:
    """Replace the history columns with daily averages, and add ratios and burst flags for the ten-minute window."""
    projected_daily_count = col("txn_count_10m") * WINDOWS_PER_DAY
    recent_amount = col("total_amount_10m").cast("decimal(22,2)")
    history_count = col("history_count")
    history_amount = col("history_amount").cast("decimal(22,2)")
    history_days = col("history_days").cast("int")
    avg_daily_count = try_divide(history_count, history_days)
    avg_daily_amount = try_divide(history_amount.cast("double"), history_days)
    signals = {
        "total_amount_10m": recent_amount,
        "avg_daily_txn_count": avg_daily_count,
        "avg_daily_amount": avg_daily_amount,
        "velocity_ratio": try_divide(projected_daily_count, avg_daily_count),
        "amount_spike_ratio": try_divide(
            recent_amount.cast("double"), avg_daily_amount
        ),
        "high_velocity_flag": _ratio_exceeds(
            projected_daily_count * history_days,
            history_count,
            thresholds.velocity_ratio,
        ),
        "amount_spike_flag": _ratio_exceeds(
            recent_amount * history_days, history_amount, thresholds.amount_spike_ratio
        ),
    }
    return metrics_df.withColumns(signals).drop(
        "history_count", "history_amount", "history_days"
    )


def compute_velocity_signals(
    payments: DataFrame, now: datetime, thresholds: BurstThresholds = BURST_THRESHOLDS
) -> DataFrame:
    """Compare each active user's last ten minutes with their 30-day baseline and flag bursts."""
    recent_activity = LookupTable.of(
        compute_recent_activity(payments, now).select(
            "user_id", *_RECENT_METRIC_COLUMNS
        ),
        ["user_id"],
    )
    history = (
        aggregate_daily_history(
            recent_activity.prune(payments, spread_by="event_ts"), now
        )
        .groupBy("user_id")
        .agg(
            F.sum("daily_count").alias("history_count"),
            F.sum("daily_amount").alias("history_amount"),
            count("*").alias("history_days"),
        )
    )
    return _with_baseline_ratios(
        recent_activity.table.join(history, "user_id", "left"), thresholds
    )


def _compute_signals_at_event_time(
    payments: DataFrame, thresholds: BurstThresholds
) -> DataFrame:
    one, amount = lit(1), col("amount")
    aggregates = {
        "txn_count_10m": Total(one, VELOCITY_WINDOW),
        "total_amount_10m": Total(amount, VELOCITY_WINDOW),
        "unique_merchants_10m": Distinct(col("merchant_id"), VELOCITY_WINDOW),
        "unique_countries_10m": Distinct(col("country"), VELOCITY_WINDOW),
        "txn_count_1h": Total(one, HOUR),
        "history_count": Total(one, HISTORY_WINDOW, HISTORY_GAP),
        "history_amount": Total(amount, HISTORY_WINDOW, HISTORY_GAP),
        "history_days": Distinct(
            periods_since_epoch("event_ts", DAY), HISTORY_WINDOW, HISTORY_GAP
        ),
    }
    return _with_baseline_ratios(
        with_trailing(payments, "user_id", "event_ts", aggregates, "transaction_id"),
        thresholds,
    )


def with_point_in_time_signals(payments: DataFrame) -> DataFrame:
    """Add velocity signals as of each payment's event time. Later payments never affect a row."""
    signal_columns = (
        *_RECENT_METRIC_COLUMNS,
        "txn_count_1h",
        "velocity_ratio",
        "amount_spike_ratio",
    )
    return _compute_signals_at_event_time(payments, BURST_THRESHOLDS).select(
        *payments.columns, *signal_columns
    )


def backtest_flags(
    payments: DataFrame, thresholds: BurstThresholds = BURST_THRESHOLDS
) -> DataFrame:
    """Compute the flag rate, precision and recall of each burst flag on the labelled payments."""
    is_fraud = col("is_fraud") == 1
    is_labelled = col("is_fraud").isNotNull()

    def evaluate_flag(flag_column: str) -> Column:
        flagged_count = count_if(is_labelled & (col(flag_column) == 1))
        true_positives = count_if(is_fraud & (col(flag_column) == 1))
        return struct(
            lit(flag_column).alias("flag"),
            flagged_count.alias("flagged"),
            true_positives.alias("caught"),
            try_divide(flagged_count, count_if(is_labelled)).alias("flagged_share"),
            try_divide(true_positives, flagged_count).alias("precision"),
            try_divide(true_positives, count_if(is_fraud)).alias("recall"),
        )

    flag_metrics = array(
        evaluate_flag("high_velocity_flag"), evaluate_flag("amount_spike_flag")
    ).alias("outcomes")
    return (
        _compute_signals_at_event_time(payments, thresholds)
        .agg(flag_metrics)
        .select(inline("outcomes"))
    )


def compute_recent_signals(
    payments: DataFrame, now: datetime, lookback: timedelta
) -> DataFrame:
    """Apply ``with_point_in_time_signals`` to payments within ``lookback``, using only the history they need."""
    active_users = LookupTable.of(
        filter_lookback(payments, now, lookback).select("user_id").distinct(),
        ["user_id"],
    )
    history = active_users.prune(
        filter_lookback(payments, now, lookback + HISTORY_WINDOW),
        spread_by="transaction_id",
    )
    return filter_lookback(with_point_in_time_signals(history), now, lookback)


def with_rolling_counts(payments: DataFrame) -> DataFrame:
    """Add the user's payment counts over the trailing hour and day, including the current payment."""
    counts = {"txn_count_1h": Total(lit(1), HOUR), "txn_count_24h": Total(lit(1), DAY)}
    return with_trailing(
        payments, "user_id", "event_ts", counts, spread_by="transaction_id"
    )


def with_amount_zscore(payments: DataFrame) -> DataFrame:
    """Add the per-user z-score of each amount, or null if all of the user's amounts are equal.

    The statistics include later payments, so using this as a training feature would leak future data.
    """
    stddev = when(F.min("amount") < F.max("amount"), stddev_samp("amount"))
    user_stats = payments.groupBy("user_id").agg(
        mean_amount().alias("_mean"), stddev.alias("_spread")
    )
    joined_df = LookupTable.of(user_stats, ["user_id"]).attach(
        payments, spread_by=struct("transaction_id", "event_ts")
    )
    zscore = try_divide(col("amount").cast("double") - col("_mean"), "_spread")
    return joined_df.select(*payments.columns, zscore.alias("amount_zscore"))


def with_seconds_since_last(payments: DataFrame) -> DataFrame:
    """Add the seconds since the user's previous payment, breaking ties by ID; null for their first payment."""
    micros_df = payments.withColumn("_at", unix_micros("event_ts"))
    aggregates = {"_previous": RunningAggregate(F.max, col("_at"))}
    lagged_df = with_running_aggregates(
        micros_df,
        ["user_id"],
        ["_at", "transaction_id"],
        aggregates,
        include_current=False,
    )
    gap_seconds = (col("_at") - col("_previous")) / to_micros(SECOND)
    return lagged_df.select(*payments.columns, gap_seconds.alias("seconds_since_last"))
