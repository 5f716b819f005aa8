"""Per-user baselines of daily activity, as of a fixed time or of each request's timestamp."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from txnrisk.functions.clock import DAY, HOUR, periods_since_epoch, shift_timestamp
from txnrisk.functions.numbers import (
    array_mean,
    array_quantile,
    array_stddev,
    floor_div,
)
from txnrisk.operators.joins import LookupTable
from txnrisk.operators.rollups import compute_daily_stats
from txnrisk.operators.running import RunningAggregate, with_running_aggregates
from txnrisk.operators.timeline import filter_lookback, get_time_range
from txnrisk.sources.workspace import materialize

# Exclude the most recent hour so that an ongoing attack does not contaminate the baseline.
HISTORY_WINDOW = 30 * DAY
HISTORY_GAP = HOUR

_BLOCK_DAYS = HISTORY_WINDOW.days + 1


def _with_baseline_stats(df: DataFrame, daily_stats: Column) -> DataFrame:
    """Add the four baseline statistics, computed from an array of at most 31 daily counts and amounts."""
    counts = col("_days.daily_count")
    amounts = col("_amounts")
    decimal_zero = lit(0).cast("decimal(32,2)")
    total = aggregate(
        amounts, decimal_zero, lambda acc, amount: (acc + amount).cast("decimal(32,2)")
    )
    return (
        df.withColumn("_days", daily_stats)
        .withColumns(
            {
                "_amounts": sort_array("_days.daily_amount"),
                "avg_daily_txn_count": array_mean(counts),
            }
        )
        .withColumns(
            {
                "std_daily_txn_count": array_stddev(counts, col("avg_daily_txn_count")),
                "avg_daily_amount": try_divide(total.cast("double"), size(amounts)),
                "p95_daily_amount": array_quantile(amounts, 0.95),
            }
        )
        .drop("_days", "_amounts")
    )


def aggregate_daily_history(payments_df: DataFrame, now: datetime) -> DataFrame:
    """Return each user's daily counts and totals over the history window ending an hour before ``now``."""
    return compute_daily_stats(
        filter_lookback(payments_df, now, HISTORY_WINDOW, HISTORY_GAP)
    )


def compute_historical_baseline(payments_df: DataFrame, now: datetime) -> DataFrame:
    """Compute the daily count's mean and stddev and the daily total's mean and p95 for each user with history."""
    daily_stats = collect_list(struct("daily_count", "daily_amount")).alias("_days")
    return _with_baseline_stats(
        aggregate_daily_history(payments_df, now).groupBy("user_id").agg(daily_stats),
        col("_days"),
    )


def _compute_boundary_day_totals(
    requests_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    """Compute each request's day-to-date user totals just before its history window starts and at its end."""
    start_ts, end_ts = (
        shift_timestamp("received_at", -offset)
        for offset in (HISTORY_WINDOW, HISTORY_GAP)
    )

    def boundary_struct(
        is_last: bool, timestamp: Column, cutoff_micros: Column
    ) -> Column:
        return struct(
            lit(is_last).alias("is_last"),
            periods_since_epoch(timestamp, DAY).alias("day"),
            cutoff_micros.alias("at"),
        )

    boundaries = array(
        boundary_struct(False, start_ts, unix_micros(start_ts) - 1),
        boundary_struct(True, end_ts, unix_micros(end_ts)),
    )
    timeline_df = payments_df.select(
        "user_id",
        periods_since_epoch("event_ts", DAY).alias("day"),
        unix_micros("event_ts").alias("at"),
        "amount",
    ).unionByName(
        requests_df.select("request_id", "user_id", inline(boundaries)),
        allowMissingColumns=True,
    )
    running_aggs = {
        "daily_count": RunningAggregate(
            F.sum, col("request_id").isNull().cast("bigint")
        ),
        "daily_amount": RunningAggregate(F.sum, coalesce("amount", lit(0))),
    }
    totals = _daily_stats_struct(col("day"), col("daily_count"), col("daily_amount"))
    return (
        with_running_aggregates(timeline_df, ["user_id", "day"], ["at"], running_aggs)
        .where(col("request_id").isNotNull())
        .groupBy("request_id", "user_id")
        .agg(
            F.max(when(~col("is_last"), totals)).alias("before_first"),
            F.max(when(col("is_last"), totals)).alias("up_to_last"),
        )
    )


def _daily_stats_struct(day: Column, count: Column, amount: Column) -> Column:
    return struct(
        day.alias("day"),
        count.alias("daily_count"),
        amount.cast("decimal(22,2)").alias("daily_amount"),
    )


def _group_days_by_block(payments_df: DataFrame) -> DataFrame:
    """Collect daily stats per user and 31-day block, covering the up to 62 days that windows starting in it span."""
    day = unix_date("day").cast("bigint")
    block = floor_div(day, _BLOCK_DAYS)
    return (
        compute_daily_stats(payments_df)
        .withColumn("block", explode(array(block - 1, block)))
        .groupBy("user_id", "block")
        .agg(
            collect_list(
                _daily_stats_struct(day, col("daily_count"), col("daily_amount"))
            ).alias("days")
        )
    )


def compute_request_baselines(
    requests_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    """Return the ``compute_historical_baseline`` stats as of each request's ``received_at``, with a ``found`` flag.

    Requests are never joined to individual payments. Each is joined to one short array of its user's daily
    totals, and the two partial days at the window boundaries are corrected using running totals.
    """
    min_ts, max_ts = get_time_range(requests_df, "received_at")
    history_df = payments_df.where(
        col("event_ts").between(min_ts - HISTORY_WINDOW, max_ts - HISTORY_GAP)
    )
    boundary_payments_df = history_df.where(
        ~col("event_ts").between(max_ts - HISTORY_WINDOW, min_ts - HISTORY_GAP - DAY)
    )
    start_totals = col("before_first")
    end_totals = col("up_to_last")
    boundary_totals_df = materialize(
        _compute_boundary_day_totals(requests_df, boundary_payments_df)
    )
    keyed_df = boundary_totals_df.withColumn(
        "block", floor_div(start_totals["day"], _BLOCK_DAYS)
    )
    joined_df = LookupTable.of(
        _group_days_by_block(history_df), ["user_id", "block"]
    ).attach(keyed_df, spread_by="request_id")

    def clip_to_window(day: Column) -> Column:
        remainder = _daily_stats_struct(
            day["day"],
            day["daily_count"] - start_totals["daily_count"],
            day["daily_amount"] - start_totals["daily_amount"],
        )
        in_window = day["day"].between(start_totals["day"], end_totals["day"])
        return (
            when(day["day"] == start_totals["day"], remainder)
            .when(day["day"] == end_totals["day"], end_totals)
            .when(in_window, day)
        )

    baselines_df = _with_baseline_stats(
        joined_df,
        F.filter(transform("days", clip_to_window), lambda day: day["daily_count"] > 0),
    )
    return baselines_df.select(
        "request_id",
        "user_id",
        col("avg_daily_txn_count").isNotNull().alias("found"),
        "avg_daily_txn_count",
        "std_daily_txn_count",
        "avg_daily_amount",
        "p95_daily_amount",
    )
