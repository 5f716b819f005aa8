"""Jobs that load new transactions into the payments table, which is append-only and deduplicated by key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from txnrisk.operators.conform import (
    PAYMENT_KEY,
    conform_events,
    conform_lines,
    first_per_key,
)
from txnrisk.operators.joins import LookupTable
from txnrisk.sources import schemas
from txnrisk.sources.batch_tables import AppendTable, KeyedTable
from txnrisk.sources.workspace import materialize


def rejected_lines_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the quarantine table for the raw lines of one import batch that failed validation."""
    return KeyedTable(spark, path, schemas.PAYMENT_IMPORTS, key=("line_id",))


def _insert_new_payments(
    table: AppendTable, payments: DataFrame, order_by: list[str]
) -> DataFrame:
    """Append and return the first payment for each key not already in the table."""
    candidates = LookupTable.of(first_per_key(payments, order_by), PAYMENT_KEY)
    # Read only the candidates' hourly chunks; for a small batch, shuffle only the matching keys.
    existing_keys_df = candidates.prune(
        table.read(table.chunks_of(candidates.table)).select(*PAYMENT_KEY), "event_ts"
    )
    new_df = materialize(
        candidates.table.join(existing_keys_df, PAYMENT_KEY, "left_anti")
    )
    if not new_df.isEmpty():
        table.append(new_df)
    return new_df


def load_events(events: DataFrame, table: AppendTable) -> None:
    """Insert valid events that conform to the table schema, keeping the earliest arrival per key."""
    _insert_new_payments(
        table, conform_events(events), ["arrived_at", "msg_partition", "msg_offset"]
    )


def load_lines(
    lines: DataFrame, table: AppendTable, rejected_table: KeyedTable
) -> DataFrame:
    """Insert the valid lines of an import batch and quarantine the rest. The load is idempotent.

    Returns each line's ``outcome`` (inserted, duplicate or rejected) and its typed values, which are null if rejected.
    """
    validated_df = materialize(conform_lines(lines.distinct()))
    is_valid = col("passes")
    rejected_table.upsert(validated_df.where(~is_valid))
    inserted_df = _insert_new_payments(
        table, validated_df.where(is_valid), ["line_id"]
    ).select("line_id", lit(True).alias("inserted"))
    outcome = (
        when(col("inserted"), "inserted")
        .when(is_valid, "duplicate")
        .otherwise("rejected")
    )
    value_columns = (
        when(is_valid, col(name)).alias(name)
        for name in ("event_ts", "amount", "is_fraud")
    )
    return validated_df.join(inserted_df, "line_id", "left").select(
        "line_id", outcome.alias("outcome"), *value_columns
    )
