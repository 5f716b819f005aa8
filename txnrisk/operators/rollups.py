"""Per-user aggregates over calendar periods and sliding windows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lag,
    lit,
    sequence,
    size,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
    xxhash64,
)

from txnrisk.functions.clock import (
    HOUR,
    MINUTE,
    interval_text,
    to_micros,
    periods_since_epoch,
    truncate_to_period,
    shift_timestamp,
    utc_date,
)

VELOCITY_WINDOW = 10 * MINUTE
VELOCITY_SLIDE = MINUTE


def mean_amount() -> Column:
    """Return the unrounded mean of ``amount``; ``avg`` on a decimal would keep only six decimal places."""
    return F.sum("amount").cast("double") / F.count("*")


def compute_daily_stats(payments: DataFrame) -> DataFrame:
    """Compute the payment count and total amount per user and UTC day."""
    return payments.groupBy("user_id", utc_date("event_ts").alias("day")).agg(
        F.count("*").alias("daily_count"), F.sum("amount").alias("daily_amount")
    )


def compute_hourly_stats(payments: DataFrame) -> DataFrame:
    """Compute count, amount and fraud statistics per user and UTC hour, for batch or streaming input."""
    aggregates = {
        "txn_count": F.count("*"),
        "total_amount": F.sum("amount"),
        "avg_amount": mean_amount(),
        "max_amount": F.max("amount"),
        "fraud_count": count_if(col("is_fraud") == 1),
    }
    grouped = payments.groupBy("user_id", window("event_ts", interval_text(HOUR)))
    stats = grouped.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return stats.select("user_id", col("window.start").alias("bucket"), *aggregates)


def _explode_sliding_windows(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "window",
        window("event_ts", *map(interval_text, (VELOCITY_WINDOW, VELOCITY_SLIDE))),
    )


def _aggregate_velocity_windows(
    windowed_df: DataFrame, txn_count: Column, count_distinct: Callable[[str], Column]
) -> DataFrame:
    aggregates = {
        "txn_count_10m": txn_count,
        "total_amount_10m": F.round(F.sum("amount"), 2),
        "unique_merchants_10m": count_distinct("merchant_cat").cast("bigint"),
        "unique_countries_10m": count_distinct("country").cast("bigint"),
    }
    windows = windowed_df.groupBy("user_id", "window").agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    bounds = col("window.start").alias("window_start"), col("window.end").alias(
        "window_end"
    )
    return windows.select("user_id", *bounds, *aggregates)


def compute_sliding_velocity(events: DataFrame) -> DataFrame:
    """Compute per-user count, total, and distinct categories and countries in ten-minute windows sliding every minute.

    Events are pre-aggregated per minute, which reduces a burst of any size to a few rows. Each value is counted
    only at its first occurrence in a window, which turns the distinct counts into plain counts. Windows are
    partitioned by user and start hour, so no task has to process a user's entire history.
    """
    per_minute_df = events.groupBy(
        "user_id",
        truncate_to_period("event_ts", VELOCITY_SLIDE).alias("event_ts"),
        "merchant_cat",
        "country",
    ).agg(F.count("*").alias("events"), F.sum("amount").alias("amount"))
    first_window_start = shift_timestamp("event_ts", VELOCITY_SLIDE - VELOCITY_WINDOW)
    start_hours = sequence(
        periods_since_epoch(first_window_start, HOUR),
        periods_since_epoch("event_ts", HOUR),
    )
    partitioned_df = per_minute_df.withColumn("hour", explode(start_hours)).repartition(
        "user_id", "hour"
    )
    last_seen_columns = {
        f"{name}_last_seen": lag("event_ts").over(
            Window.partitionBy("user_id", "hour", name).orderBy("event_ts")
        )
        for name in ("merchant_cat", "country")
    }

    def count_first_occurrences(name: str) -> Column:
        return F.count("*") - count_if(col(f"{name}_last_seen") >= col("window.start"))

    starts_in_hour = periods_since_epoch("window.start", HOUR) == col("hour")
    windowed_df = _explode_sliding_windows(
        partitioned_df.withColumns(last_seen_columns)
    ).where(starts_in_hour)
    return _aggregate_velocity_windows(
        windowed_df, F.sum("events"), count_first_occurrences
    )


def _exact_distinct_count(name: str) -> Column:
    return size(collect_set(name))


def _approx_distinct_count(name: str) -> Column:
    """Estimate the distinct count with an HLL sketch. Values are hashed because the sketch ignores empty strings."""
    return hll_sketch_estimate(hll_sketch_agg(xxhash64(name)))


def compute_streaming_velocity(
    events: DataFrame, exact: bool = False, bundle_size: int = 1
) -> DataFrame:
    """Compute the ``compute_sliding_velocity`` metrics on a stream.

    Distinct counts are estimated with an HLL sketch, which bounds each window's state to a few kilobytes. With
    ``exact``, the state stores each window's distinct category and country codes instead.

    In exact mode, ``bundle_size`` consecutive windows can share one state row, so each event updates fewer rows.
    The watermark finalizes a bundle only when its last window closes, so bundling suits streams with no late events.
    """
    if bundle_size > 1:
        if not exact:
            raise ValueError("Only windows with exact distinct counts can be bundled.")
        return _aggregate_bundled_windows(events, bundle_size)
    return _aggregate_velocity_windows(
        _explode_sliding_windows(events),
        F.count("*"),
        _exact_distinct_count if exact else _approx_distinct_count,
    )


def _aggregate_bundled_windows(events: DataFrame, bundle_size: int) -> DataFrame:
    """Aggregate ``bundle_size`` consecutive windows per group, storing their counts, totals and per-minute codes."""
    bundle_slide = bundle_size * VELOCITY_SLIDE
    slide_micros = to_micros(VELOCITY_SLIDE)
    bundle_window = window(
        "event_ts",
        interval_text(bundle_slide + VELOCITY_WINDOW - VELOCITY_SLIDE),
        interval_text(bundle_slide),
    )
    bundle_start_micros = unix_micros("window.start")

    def is_in_window(window_index: Column | int, minute_offset: Column) -> Column:
        return (minute_offset >= window_index) & (
            minute_offset < window_index + VELOCITY_WINDOW // VELOCITY_SLIDE
        )

    def aggregate_window(window_index: int) -> Column:
        in_window = is_in_window(window_index, col("minute"))
        count = count_if(in_window)
        total = F.sum(when(in_window, col("amount")))
        return struct(
            lit(window_index).cast("bigint").alias("place"),
            count.alias("events"),
            total.alias("total"),
        )

    def count_distinct(name: str) -> Column:
        window_codes = F.filter(
            "seen", lambda entry: is_in_window(col("place"), entry["minute"])
        )
        return (
            when(col("events") == 1, 1)
            .otherwise(size(array_distinct(window_codes[name])))
            .cast("bigint")
        )

    minute_offset = (
        (unix_micros("event_ts") - bundle_start_micros) / slide_micros
    ).cast("int")
    seen_codes = collect_set(struct("minute", "merchant_cat", "country")).alias("seen")
    grouped = (
        events.withColumn("window", bundle_window)
        .withColumn("minute", minute_offset)
        .groupBy("user_id", "window")
    )
    bundles = grouped.agg(
        array(*map(aggregate_window, range(bundle_size))).alias("sums"), seen_codes
    )
    windows = bundles.select("user_id", "window", "seen", inline("sums")).where(
        "events > 0"
    )
    window_start = timestamp_micros(bundle_start_micros + col("place") * slide_micros)
    return windows.select(
        "user_id",
        window_start.alias("window_start"),
        shift_timestamp(window_start, VELOCITY_WINDOW).alias("window_end"),
        col("events").alias("txn_count_10m"),
        F.round("total", 2).alias("total_amount_10m"),
        count_distinct("merchant_cat").alias("unique_merchants_10m"),
        count_distinct("country").alias("unique_countries_10m"),
    )
