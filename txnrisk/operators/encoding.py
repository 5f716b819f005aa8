"""Frequency and ordinal encoding of categorical columns.

The fitted mapping is kept as a DataFrame with one row per feature and value, because a high-cardinality
column such as a card number can have more distinct values than fit on one machine.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import FractionalType

from txnrisk.functions.features import quoted
from txnrisk.functions.numbers import finite
from txnrisk.operators.joins import LookupTable, estimate_row_bytes
from txnrisk.operators.running import with_row_number
from txnrisk.sources.files import read_report, write_report
from txnrisk.sources.workspace import materialize


def _cast_to_string(df: DataFrame, name: str) -> Column:
    """Cast a column to string, with null for missing or non-finite values. Adding zero normalizes -0.0 to 0.0."""
    if isinstance(df.schema[name].dataType, FractionalType):
        return (finite(col(name)) + 0.0).cast("string")
    return col(name).cast("string")


@dataclass(frozen=True)
class Encoder:
    """Frequency and ordinal encoder that fits both encodings in one pass.

    A ``by_frequency`` column produces ``<column>_freq``: the value's relative frequency among the column's
    non-null rows, or null for a missing or unseen value.

    A ``by_position`` column produces ``<column>_enc``: the value's zero-based index among the column's values
    in code point order. The mapping gives each column's fallback category for null and unseen values. If that
    category was not seen during fitting, it is encoded as ``absent_code`` if set, or else the first unused code.
    """

    codes: DataFrame
    by_frequency: Sequence[str]
    by_position: Mapping[str, str]
    absent_code: int | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        by_frequency: Sequence[str] = (),
        by_position: Mapping[str, str] | None = None,
    ) -> Self:
        """Count the values of all encoded columns and assign ordinal codes for the ``by_position`` columns."""
        fallbacks = dict(by_position or {})
        entries = [
            struct(lit(f"{name}_freq"), _cast_to_string(df, name), lit(False))
            for name in by_frequency
        ]
        for name, fallback_value in fallbacks.items():
            value = coalesce(_cast_to_string(df, name), lit(fallback_value))
            entries.append(struct(lit(f"{name}_enc"), value, value == fallback_value))
        entries_schema = (
            "array<struct<feature: string, value: string, is_fallback: boolean>>"
        )
        non_null_df = df.select(inline(array(*entries).cast(entries_schema))).where(
            col("value").isNotNull()
        )
        codes_df = materialize(
            non_null_df.groupBy("feature", "value", "is_fallback").agg(
                count("*").alias("code")
            )
        )
        if fallbacks:
            is_ordinal = col("feature").endswith("_enc")
            ranked_df = with_row_number(
                codes_df.where(is_ordinal), ["feature"], ["value"], "code"
            )
            codes_df = materialize(
                codes_df.where(~is_ordinal).unionByName(
                    ranked_df.withColumn("code", col("code") - 1)
                )
            )
        return cls(codes_df, list(by_frequency), fallbacks)

    def transform(self, df: DataFrame, spread_by: str = "transaction_id") -> DataFrame:
        """Add the encoded columns, using one lookup join per column."""
        fitted_fallback_code = F.max(when(col("is_fallback"), col("code")))
        fallback_code = coalesce(
            fitted_fallback_code, lit(self.absent_code), count("*")
        )
        stats_df = self.codes.groupBy("feature").agg(
            F.sum(estimate_row_bytes(self.codes)), F.sum("code"), fallback_code
        )
        stats_by_feature = {feature: stats for feature, *stats in stats_df.collect()}
        source_cols = {f"{name}_freq": name for name in self.by_frequency}
        source_cols |= {f"{name}_enc": name for name in self.by_position}

        keyed_df = df.withColumns(
            {
                f"_{feature}": _cast_to_string(df, name)
                for feature, name in source_cols.items()
            }
        )
        joined_df, encoded_cols = keyed_df, []
        for feature in source_cols:
            size_bytes, non_null_count, fallback = stats_by_feature.get(
                feature, (0, 0, 0)
            )
            lookup_df = (
                self.codes.where(col("feature") == feature)
                .select("value", "code")
                .toDF(f"_{feature}", feature)
            )
            joined_df = LookupTable(lookup_df, [f"_{feature}"], size_bytes).attach(
                joined_df, spread_by, unjoined=keyed_df
            )
            if feature.endswith("_freq"):
                encoded_cols.append(
                    try_divide(feature, lit(non_null_count))
                    .cast("float")
                    .alias(feature)
                )
            else:
                encoded_cols.append(
                    coalesce(feature, lit(fallback)).cast("int").alias(feature)
                )
        return joined_df.select(*map(quoted, df.columns), *encoded_cols)

    def save(self, path: str) -> None:
        """Save the fitted encoder to a new directory."""
        self.codes.write.parquet(f"{path}/codes")
        config = {
            "by_frequency": self.by_frequency,
            "by_position": self.by_position,
            "absent_code": self.absent_code,
        }
        write_report(self.codes.sparkSession, f"{path}/columns.json", config)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved encoder."""
        return cls(
            spark.read.parquet(f"{path}/codes"),
            **read_report(spark, f"{path}/columns.json"),
        )
