"""Time ranges and sliding-window counts for any table with a timestamp column."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    sequence,
    timestamp_micros,
    unix_micros,
)

from txnrisk.functions.clock import (
    from_micros,
    to_micros,
    periods_since_epoch,
    truncate_to_period,
)


def get_time_range(
    df: DataFrame, time_column: str = "event_ts"
) -> tuple[datetime, datetime]:
    """Return the minimum and maximum timestamps, or the epoch for both if the table is empty.

    The bounds are collected as literals so later filters can be pushed down to skip files and row groups.
    """
    min_micros, max_micros = df.agg(
        unix_micros(F.min(time_column)), unix_micros(F.max(time_column))
    ).first()
    return from_micros(min_micros or 0), from_micros(max_micros or 0)


def get_max_time(df: DataFrame, time_column: str = "event_ts") -> datetime:
    """Return the maximum timestamp in the table."""
    return get_time_range(df, time_column)[1]


def filter_lookback(
    df: DataFrame,
    now: datetime,
    max_age: timedelta,
    min_age: timedelta = timedelta(0),
    time_column: str = "event_ts",
) -> DataFrame:
    """Return the rows between ``now - max_age`` and ``now - min_age``, inclusive."""
    return df.where(col(time_column).between(now - max_age, now - min_age))


def compute_sliding_counts(
    df: DataFrame,
    time_column: str,
    window_duration: timedelta,
    step: timedelta,
    conditions: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Count the rows matching each condition in windows of ``window_duration`` that slide every ``step``.

    Returns one row per key and non-empty window; ``window_end`` is exclusive. Rows are pre-aggregated per
    step, so only the partial counts are exploded into the overlapping windows.
    """
    step_counts = df.groupBy(
        *keys, truncate_to_period(time_column, step).alias("_step")
    ).agg(*(count_if(condition).alias(name) for name, condition in conditions.items()))
    return compute_sliding_sums(
        step_counts, "_step", window_duration, step, list(conditions), keys
    )


def compute_sliding_sums(
    step_counts: DataFrame,
    time_column: str,
    window_duration: timedelta,
    step: timedelta,
    count_columns: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Sum per-step counts over the same sliding windows as ``compute_sliding_counts``."""
    step_index = periods_since_epoch(time_column, step)
    return (
        step_counts.withColumn(
            "_end",
            explode(sequence(step_index + 1, step_index + window_duration // step)),
        )
        .groupBy(
            *keys, timestamp_micros(col("_end") * to_micros(step)).alias("window_end")
        )
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
