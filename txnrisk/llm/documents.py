"""Shared helpers for operators that process document DataFrames."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, max_by, struct

from txnrisk.operators.joins import LookupTable

SMALL_BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes for the rest of the session, unless a size is already configured.

    Spark's default of 10,000 rows amounts to tens of megabytes of documents. These buffers are allocated
    off-heap, and in a long-running application the memory they leave behind adds up to hundreds of megabytes.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(SMALL_BATCH_BYTES))


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def compute_num_partitions(
    spark: SparkSession, total_size: int, max_partition_size: int
) -> int:
    """Return a partition count that respects ``max_partition_size`` and gives every core at least one partition."""
    return max(
        math.ceil(total_size / max_partition_size),
        spark.sparkContext.defaultParallelism,
    )


def deduplicate_by_id(df: DataFrame, id_column: str, by: str) -> DataFrame:
    """Drop rows with a null ID and keep the row with the greatest ``by`` value for each ID.

    Only the IDs are shuffled unless duplicates are found.
    """
    non_null_df = df.where(col(id_column).isNotNull())
    id_expr = col(id_column).alias("id")
    if (
        non_null_df.select(id_expr).groupBy("id").count().where("count > 1").count()
        == 0
    ):
        return non_null_df
    wrapped_df = non_null_df.select(id_expr, struct("*").alias("row"))
    return (
        wrapped_df.groupBy("id")
        .agg(max_by("row", struct(f"row.{by}")).alias("row"))
        .select("row.*")
    )


def filter_by_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids_df`` (semi join), preserving all columns."""
    return (
        _build_id_lookup(ids_df)
        .prune(_wrap_in_struct(docs_df), spread_by="row.text")
        .select("row.*")
    )


def exclude_by_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids_df`` (anti join), preserving all columns."""
    return (
        _build_id_lookup(ids_df)
        .exclude(_wrap_in_struct(docs_df), spread_by="row.text")
        .select("row.*")
    )


def _build_id_lookup(ids_df: DataFrame) -> LookupTable:
    return LookupTable.of(ids_df.select("doc_id").distinct(), ["doc_id"])


def _wrap_in_struct(docs_df: DataFrame) -> DataFrame:
    """Nest the caller's columns in a struct to avoid column name collisions in a join."""
    return docs_df.select("doc_id", struct("*").alias("row"))
