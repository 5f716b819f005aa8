"""A table with hundreds of columns, vertically partitioned into two DataFrames."""

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField

from txnrisk.functions.features import quoted
from txnrisk.session import estimate_sort_tasks

# Above 100 columns, Spark reads Parquet row by row and disables whole-stage codegen.
_COLUMNS_PER_SCAN = 96


@dataclass(frozen=True)
class WideTable:
    """A logical left join of ``main`` with ``extra`` on ``key``.

    The parts are kept separate so that single-column operations never have to shuffle ``main`` for a join.
    """

    main: DataFrame
    extra: DataFrame | None = None
    key: str = "transaction_id"

    def joined(self) -> DataFrame:
        """Join both parts into one DataFrame.

        Spark sizes join tasks by compressed bytes, but sorting wide rows takes eight bytes per cell, even for
        nulls. A wide ``main`` is therefore counted, and the join's partition count is derived from the cell count.
        """
        if self.extra is None:
            return self.main
        main, extra = self.main, self.extra
        is_wide = len(main.columns) > _COLUMNS_PER_SCAN and not main.isStreaming
        if is_wide and (
            num_partitions := estimate_sort_tasks(
                main.sparkSession, main.count() * len(self.columns())
            )
        ):
            main = main.repartition(num_partitions, self.key)
            extra = extra.repartition(num_partitions, self.key)
        return main.join(extra, self.key, "left")

    def fields(self, data_type: type = DataType) -> list[StructField]:
        """Return the schema fields of the given data type, in column order."""
        extra_fields = (
            []
            if self.extra is None
            else [field for field in self.extra.schema if field.name != self.key]
        )
        return [
            field
            for field in (*self.main.schema, *extra_fields)
            if isinstance(field.dataType, data_type)
        ]

    def columns(self, data_type: type = DataType) -> list[str]:
        """Return the names of the columns of the given data type, in column order."""
        return [field.name for field in self.fields(data_type)]

    def only(self, column_names: Collection[str]) -> Self:
        """Select the join key and the given columns, ignoring any that do not exist."""

        def select_columns(df: DataFrame) -> DataFrame:
            return df.selectExpr(
                *(
                    quoted(name)
                    for name in df.columns
                    if name in column_names or name == self.key
                )
            )

        return replace(
            self,
            main=select_columns(self.main),
            extra=None if self.extra is None else select_columns(self.extra),
        )

    def without(self, column_names: Collection[str]) -> Self:
        """Drop the given columns."""
        return self.only(set(self.columns()) - set(column_names))

    def derive(
        self,
        source_columns: Collection[str],
        add_columns: Callable[[DataFrame], DataFrame],
    ) -> Self:
        """Add the columns that ``add_columns`` derives from ``source_columns``.

        They are stored in ``extra``, so joins in the transformation never copy or shuffle the wide rows of ``main``.
        """
        narrow_table = replace(self.only(source_columns), extra=self.extra)
        main_columns = [name for name in narrow_table.main.columns if name != self.key]
        return replace(
            self, extra=add_columns(narrow_table.joined()).drop(*main_columns)
        )

    def scans(
        self, column_names: Sequence[str], context_columns: Sequence[str] = ()
    ) -> Iterator[tuple[DataFrame, Sequence[str]]]:
        """Split columns into batches narrow enough to scan efficiently, yielding each with its source DataFrame.

        Batches preserve the table's column order. Each DataFrame also includes ``context_columns`` from ``main``.
        """
        main_columns = set(self.main.columns)
        for batch in batched(
            (name for name in column_names if name in main_columns), _COLUMNS_PER_SCAN
        ):
            yield self.main, batch
        for batch in batched(
            (name for name in column_names if name not in main_columns),
            _COLUMNS_PER_SCAN,
        ):
            yield self.extra.join(
                self.main.select(self.key, *context_columns), self.key
            ), batch
