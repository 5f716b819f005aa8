"""Exact quantiles and summary statistics for groups that are too large for one task.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This module instead
counts each distinct value and locates the target ranks in the cumulative counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, sqrt, try_divide, when

from txnrisk.functions.numbers import interpolate
from txnrisk.operators.joins import LookupTable
from txnrisk.operators.running import RunningAggregate, with_running_aggregates
from txnrisk.sources.workspace import materialize


def compute_summary_stats(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute summary statistics for each key that has at least one non-null value.

    The output columns are ``count``, ``mean``, ``stddev`` (sample), ``min_value``, ``max_value`` and one
    linearly interpolated quantile per entry in ``quantiles``.
    """
    value = col(value_col)
    frequency = col("_repeats")
    counts_df = materialize(
        df.where(value.isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_repeats"))
    )
    mean = when(F.min(value) == F.max(value), F.min(value)).otherwise(
        F.sum(value * frequency) / F.sum(frequency)
    )
    group_stats = LookupTable.of(
        counts_df.groupBy(*keys).agg(
            F.sum(frequency).alias("count"), mean.alias("mean")
        ),
        keys,
    )
    cumulative_df = with_running_aggregates(
        counts_df, keys, [value_col], {"_up_to": RunningAggregate(F.sum, frequency)}
    )

    def quantile(probability: float) -> Column:
        position = (col("count") - 1) * probability
        lower, upper = (
            F.min(when(col("_up_to") > rank, value))
            for rank in (floor(position), ceil(position))
        )
        return interpolate(lower, upper, position)

    sum_squared_deviations = F.sum(
        frequency * (value - col("mean")) * (value - col("mean"))
    )
    return (
        group_stats.attach(cumulative_df, spread_by=value_col)
        .groupBy(*keys, "count", "mean")
        .agg(
            sqrt(try_divide(sum_squared_deviations, col("count") - 1)).alias("stddev"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *(
                quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ),
        )
    )
