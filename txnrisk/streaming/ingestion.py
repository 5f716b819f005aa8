"""Streaming jobs that ingest raw messages from the topic into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.clock import SECOND
from txnrisk.jobs.loading import load_events
from txnrisk.operators.messages import valid_events, with_reject_reason
from txnrisk.sources import schemas
from txnrisk.sources.batch_tables import AppendTable
from txnrisk.streaming.runner import start

INGESTION_TRIGGER = 10 * SECOND


def accepted_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of messages that decode successfully, stored unchanged."""
    return AppendTable(spark, path, schemas.MESSAGES)


def quarantine_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of messages that fail to decode, with their original bytes and the rejection reason."""
    return AppendTable(
        spark, path, f"{schemas.MESSAGES}, reason string, missing_fields string"
    )


def start_quarantine_stream(
    messages_df: DataFrame,
    accepted: AppendTable,
    quarantine: AppendTable,
    checkpoint: str,
    live: bool = True,
) -> StreamingQuery:
    """Start a stream that routes each message to either the accepted or the quarantine table, exactly once."""

    def route_batch(batch_df: DataFrame, batch_label: str) -> None:
        accepted.append(batch_df.where(col("reason").isNull()), once=batch_label)
        quarantine.append(batch_df.where(col("reason").isNotNull()), once=batch_label)

    return start(
        with_reject_reason(messages_df),
        route_batch,
        checkpoint,
        INGESTION_TRIGGER if live else None,
    )


def start_payments_load_stream(
    messages_df: DataFrame, table: AppendTable, checkpoint: str, live: bool = True
) -> StreamingQuery:
    """Start a stream that inserts each valid event whose key is not already in the payments table.

    Events are deduplicated against the table rather than streaming state, so duplicates are dropped however late they arrive.
    """
    trigger_interval = INGESTION_TRIGGER if live else None
    return start(
        valid_events(messages_df),
        lambda batch_df, _: load_events(batch_df, table),
        checkpoint,
        trigger_interval,
    )
