"""Lookup and as-of joins that handle skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from txnrisk.operators.running import RunningAggregate, with_running_aggregates
from txnrisk.operators.slices import SLICE_COLUMN, SLICE_COUNT_COLUMN, SliceBoundaries
from txnrisk.session import MAX_BROADCAST_BYTES, get_size_limit
from txnrisk.sources.workspace import materialize

_CELL_OVERHEAD_BYTES = 16


def _estimate_cell_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        content_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        content_bytes = sum(
            _estimate_cell_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        content_bytes = aggregate(
            value,
            lit(0),
            lambda acc, item: acc + _estimate_cell_bytes(item, data_type.elementType),
        )
    else:
        return lit(_CELL_OVERHEAD_BYTES)
    return coalesce(content_bytes, lit(0)) + _CELL_OVERHEAD_BYTES


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return a conservative estimate of each row's in-memory size, independent of its size on disk."""
    return sum(
        _estimate_cell_bytes(col(field.name), field.dataType) for field in df.schema
    )


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table with one row per join key and an estimated size."""

    table: DataFrame
    keys: Sequence[str]
    size_bytes: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> Self:
        """Materialize the table and estimate its size."""
        materialized_df = materialize(table)
        return cls(
            materialized_df,
            keys,
            materialized_df.agg(F.sum(estimate_row_bytes(materialized_df))).first()[0]
            or 0,
        )

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= get_size_limit(
            self.table.sparkSession, MAX_BROADCAST_BYTES
        )

    def attach(
        self, df: DataFrame, spread_by: Column | str, unjoined: DataFrame | None = None
    ) -> DataFrame:
        """Left-join the table to ``df``.

        A small table is broadcast. Otherwise skewed keys, including null, are salted with the hash of
        ``spread_by``, and only their lookup rows are replicated across the salt values. When chaining
        lookups, skew is detected on the ``unjoined`` DataFrame to avoid recomputing earlier joins.
        """
        return self._join(df, "left", spread_by, df if unjoined is None else unjoined)

    def prune(self, df: DataFrame, spread_by: Column | str) -> DataFrame:
        """Keep the rows with a matching key (left semi join). Skewed keys are salted as in ``attach``."""
        return self._join(df, "left_semi", spread_by, df)

    def exclude(self, df: DataFrame, spread_by: Column | str) -> DataFrame:
        """Keep the rows with no matching key (left anti join). Skewed keys are salted as in ``attach``."""
        return self._join(df, "left_anti", spread_by, df)

    def _join(
        self,
        df: DataFrame,
        how: str,
        spread_by: Column | str,
        skew_source_df: DataFrame,
    ) -> DataFrame:
        keys = list(self.keys)
        if self.fits_broadcast:
            return df.join(broadcast(self.table), keys, how)
        slices = SliceBoundaries.fit(
            skew_source_df.withColumn(SLICE_COLUMN, xxhash64(spread_by)),
            keys,
            [SLICE_COLUMN],
        )
        if not slices:
            return df.join(self.table, keys, how)
        salted_df = slices.with_count(df).withColumn(
            SLICE_COLUMN, pmod(xxhash64(spread_by), SLICE_COUNT_COLUMN)
        )
        salt_values = explode(sequence(lit(0), col(SLICE_COUNT_COLUMN) - 1))
        replicated_df = slices.with_count(self.table).withColumn(
            SLICE_COLUMN, salt_values
        )
        return (
            salted_df.drop(SLICE_COUNT_COLUMN)
            .join(replicated_df.drop(SLICE_COUNT_COLUMN), [*keys, SLICE_COLUMN], how)
            .drop(SLICE_COLUMN)
        )


def asof_join(
    df: DataFrame,
    history_df: DataFrame,
    key: str,
    time_col: str,
    history_order: Sequence[str],
    known_at: str | None = None,
) -> DataFrame:
    """Join each row to the latest ``history_df`` row with the same key at or before its ``time_col``.

    The latest row is the greatest by ``history_order``. The history timestamp is the ``known_at`` column, which
    defaults to the first ordering column. Unmatched rows get nulls in the added columns. Both sides are unioned
    into one timeline, which avoids the row explosion of a range join.
    """
    known_at = known_at or history_order[0]
    value_cols = [name for name in history_df.columns if name != key]
    version_struct = struct(
        *history_order, *(name for name in value_cols if name not in history_order)
    )
    versions_df = history_df.where(col(key).isNotNull() & col(known_at).isNotNull())
    # The tie-breaker lets rows sharing a timestamp be split across slices. It is null for history rows, so they sort first.
    timeline_df = df.withColumns(
        {"_at": unix_micros(time_col), "_tie": F.hash(*df.columns)}
    ).unionByName(
        versions_df.select(
            key, unix_micros(known_at).alias("_at"), version_struct.alias("_match")
        ),
        allowMissingColumns=True,
    )
    matched_df = with_running_aggregates(
        timeline_df,
        [key],
        ["_at", "_tie"],
        {"_match": RunningAggregate(F.max, col("_match"))},
    )
    left_rows_df = matched_df.where(col("_tie").isNotNull())
    return left_rows_df.select(
        *df.columns, *(col("_match")[name].alias(name) for name in value_cols)
    )
