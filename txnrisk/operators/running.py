"""Skew-resistant running sums, minima, maxima and ranks that split hot keys across tasks."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from txnrisk.operators.slices import SLICE_COLUMN, SLICE_COUNT_COLUMN, SliceBoundaries

_CARRY_COLUMN = "_carried"


class RunningAggregate(NamedTuple):
    """A running aggregate. ``combine`` must also merge its own partial results, as ``sum``, ``min`` and ``max`` do."""

    combine: Callable[[str], Column]
    value: Column


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    include_current: bool = True,
    boundaries: SliceBoundaries | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a column for each running aggregate, computed per key in ascending ``order_by`` order.

    With ``include_current``, the window frame includes the current row and its ties; otherwise only preceding rows.

    Hot keys are range-partitioned into slices. Each slice is reduced to a partial aggregate, and is prefixed
    with a carry row that combines the partial aggregates of all earlier slices. Slices are sorted across
    ``num_partitions`` partitions if given; otherwise the session determines the partition count.
    """
    boundaries = (
        SliceBoundaries.fit(df, keys, order_by) if boundaries is None else boundaries
    )
    values_df = df.withColumns(
        {name: aggregate.value for name, aggregate in aggregates.items()}
    )

    def accumulate(
        input_df: DataFrame,
        partition_by: Sequence[str],
        sort_columns: Sequence[Column | str],
        inclusive: bool,
    ):
        window = Window.partitionBy(*partition_by).orderBy(*sort_columns)
        window = (
            window if inclusive else window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return input_df.withColumns(
            {
                name: combine(name).over(window)
                for name, (combine, _) in aggregates.items()
            }
        )

    if not boundaries:
        return accumulate(values_df, keys, order_by, include_current)

    sliced_df = boundaries.assign(values_df, order_by)
    partial_aggregates = (
        sliced_df.where(col(SLICE_COUNT_COLUMN) > 1)
        .groupBy(*keys, SLICE_COLUMN)
        .agg(*(combine(name).alias(name) for name, (combine, _) in aggregates.items()))
    )
    carry_df = accumulate(
        partial_aggregates, keys, [SLICE_COLUMN], inclusive=False
    ).withColumn(_CARRY_COLUMN, lit(True))
    combined_df = sliced_df.drop(SLICE_COUNT_COLUMN).unionByName(
        carry_df, allowMissingColumns=True
    )
    if num_partitions:
        combined_df = combined_df.repartition(num_partitions, *keys, SLICE_COLUMN)
    accumulated_df = accumulate(
        combined_df,
        [*keys, SLICE_COLUMN],
        [desc(_CARRY_COLUMN), *order_by],
        include_current,
    )
    return accumulated_df.where(col(_CARRY_COLUMN).isNull()).drop(
        SLICE_COLUMN, _CARRY_COLUMN
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a 1-based row number within each key. The ordering must have no ties."""
    return with_running_aggregates(
        df,
        keys,
        order_by,
        {output_column: RunningAggregate(F.sum, lit(1).cast("bigint"))},
    )
