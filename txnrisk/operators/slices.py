"""Detect hot keys and range-partition them into slices of similar size to mitigate data skew.

A key is hot if it has more than one task's share of the rows. Sampling identifies these keys and chooses
their slice boundaries. This only affects how work is distributed: every row is processed, and any choice
of boundaries gives the same results. Regardless of data size, the sample has about 256 rows and yields at
most about four boundaries per shuffle partition, so the boundaries are safe to broadcast.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from operator import add
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    size,
    sort_array,
    struct,
)

from txnrisk.session import MIN_HOT_KEY_ROWS, get_parallelism, get_size_limit

SLICE_COLUMN = "_slice"
SLICE_COUNT_COLUMN = "_slice_count"

_BOUNDARIES_COLUMN = "_cuts"
_SORT_KEY_COLUMN = "_place"
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 64


@dataclass(frozen=True)
class SliceBoundaries:
    """The sort key values at which a new slice starts, for each hot key. All other keys have a single slice."""

    keys: tuple[str, ...]
    cuts: pa.Table | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
        min_tasks: int = 1,
    ) -> Self:
        """Choose boundaries on the ``order_by`` columns for a shuffle across at least ``min_tasks`` tasks.

        Unless ``row_count`` is given, this scans ``df`` twice, so it should be cheap to read.
        """
        spark = df.sparkSession
        row_count = df.count() if row_count is None else row_count
        rows_per_task = max(
            get_size_limit(spark, MIN_HOT_KEY_ROWS),
            math.ceil(row_count / max(get_parallelism(spark), min_tasks)),
        )
        if row_count <= rows_per_task:
            return cls(tuple(keys), None)
        rows_per_slice = math.ceil(rows_per_task / _SLICES_PER_TASK)
        stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
        sample_df = df.select(
            *keys, struct(*order_by).alias(_BOUNDARIES_COLUMN)
        ).sample(stride / rows_per_slice, seed=0)
        samples_by_key = sample_df.groupBy(*keys).agg(
            sort_array(collect_list(_BOUNDARIES_COLUMN)).alias(_BOUNDARIES_COLUMN)
        )
        boundaries = array_distinct(
            F.filter(
                _BOUNDARIES_COLUMN, lambda _, index: (index > 0) & (index % stride == 0)
            )
        )
        hot_key_table = (
            samples_by_key.where(size(_BOUNDARIES_COLUMN) > stride * _SLICES_PER_TASK)
            .withColumn(_BOUNDARIES_COLUMN, boundaries)
            .toArrow()
        )
        return cls(tuple(keys), hot_key_table if hot_key_table.num_rows else None)

    def __bool__(self) -> bool:
        return self.cuts is not None

    def busy_values(self, key: str) -> list:
        """Return the value of the ``key`` column for each hot key."""
        return self.cuts[key].to_pylist() if self else []

    def moved_by(self, offsets: Sequence[tuple[int, ...]]) -> Self:
        """Return boundaries for copies of the rows shifted by ``offsets``, each with one value per sort column."""

        def shift_boundaries(boundaries: list[dict]) -> list[tuple]:
            return sorted(
                {
                    tuple(map(add, boundary.values(), offset))
                    for boundary in boundaries
                    for offset in offsets
                }
            )

        shifted = pa.array(
            [
                shift_boundaries(boundaries)
                for boundaries in self.cuts[_BOUNDARIES_COLUMN].to_pylist()
            ],
            self.cuts[_BOUNDARIES_COLUMN].type,
        )
        return replace(
            self,
            cuts=self.cuts.drop_columns(_BOUNDARIES_COLUMN).append_column(
                _BOUNDARIES_COLUMN, shifted
            ),
        )

    def with_count(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COUNT_COLUMN``, the number of slices for each row's key."""
        boundary_counts = self._table(df).withColumn(
            _BOUNDARIES_COLUMN, size(_BOUNDARIES_COLUMN)
        )
        return (
            self._attach(df, boundary_counts)
            .withColumn(SLICE_COUNT_COLUMN, coalesce(_BOUNDARIES_COLUMN, lit(0)) + 1)
            .drop(_BOUNDARIES_COLUMN)
        )

    def assign(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Add ``SLICE_COUNT_COLUMN`` and ``SLICE_COLUMN``, a 0-based index that is non-decreasing in sort order."""
        sliced_df = self._attach(df, self._table(df)).withColumns(
            {SLICE_COLUMN: lit(0), _SORT_KEY_COLUMN: struct(*order_by)}
        )
        # Binary search, unrolled into projections so that it stays within whole-stage codegen.
        for bit in reversed(
            range(max(map(len, self.cuts[_BOUNDARIES_COLUMN])).bit_length())
        ):
            boundary_reached = f"get({_BOUNDARIES_COLUMN}, {SLICE_COLUMN} + {2**bit - 1}) <= {_SORT_KEY_COLUMN}"
            sliced_df = sliced_df.withColumn(
                SLICE_COLUMN,
                expr(f"{SLICE_COLUMN} + if({boundary_reached}, {2**bit}, 0)"),
            )
        return sliced_df.withColumn(
            SLICE_COUNT_COLUMN, coalesce(array_size(_BOUNDARIES_COLUMN), lit(0)) + 1
        ).drop(_BOUNDARIES_COLUMN, _SORT_KEY_COLUMN)

    def _table(self, df: DataFrame) -> DataFrame:
        return df.sparkSession.createDataFrame(self.cuts)

    def _attach(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        if not self.keys:
            return df.withColumn(_BOUNDARIES_COLUMN, lookup_df.scalar())
        key_aliases = {key: f"_busy_{key}" for key in self.keys}
        join_condition = [
            col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
        ]
        return df.join(
            broadcast(lookup_df.withColumnsRenamed(key_aliases)), join_condition, "left"
        ).drop(*key_aliases.values())
