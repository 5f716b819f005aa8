"""Ingestion and publishing queries for the transaction topic, import files and the payments table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, json_tuple

from txnrisk.functions.clock import HOUR, parse_wire_time, truncate_to_period
from txnrisk.jobs.loading import load_lines, rejected_lines_table
from txnrisk.operators import messages
from txnrisk.operators.timeline import get_max_time
from txnrisk.operators.velocity import ANALYSIS_LOOKBACK
from txnrisk.plans import inputs
from txnrisk.sources.batch_tables import AppendTable
from txnrisk.sources.hourly_chunks import payments_table, read_trailing_window
from txnrisk.sources.tables import read_table
from txnrisk.sources.topics import FolderTopic
from txnrisk.sources.workspace import new_output_path
from txnrisk.streaming.ingestion import (
    accepted_table,
    quarantine_table,
    start_payments_load_stream,
    start_quarantine_stream,
)
from txnrisk.streaming.metrics import event_quality_table, start_event_quality_stream
from txnrisk.streaming.replay import publish_payments
from txnrisk.streaming.runner import run

_MESSAGE_POSITION_COLUMNS = ("msg_partition", "msg_offset")


def classify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw message's main fields and its three validation flags."""
    fields = ("transaction_id", "user_id", "amount", "event_ts")
    flags = ("is_valid_json", "has_required_fields", "has_valid_event_ts")
    return messages.classify(inputs.load_messages(spark, data_dir)).select(
        *_MESSAGE_POSITION_COLUMNS, *fields, *flags
    )


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that pass required-field and type validation as transaction events."""
    return messages.valid_events(inputs.load_messages(spark, data_dir)).drop(
        "arrived_at"
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages to the accepted or quarantine table, and return each quarantined message's rejection reason."""
    output_dir = new_output_path(spark, "message_quarantine")
    accepted = accepted_table(spark, f"{output_dir}/accepted")
    quarantine = quarantine_table(spark, f"{output_dir}/quarantine")
    message_stream = inputs.load_message_stream(spark, data_dir)
    run(
        start_quarantine_stream(
            message_stream, accepted, quarantine, f"{output_dir}/checkpoint", live=False
        )
    )
    return quarantine.read().select(
        *_MESSAGE_POSITION_COLUMNS, "reason", "missing_fields"
    )


def event_quality_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a data quality table of invalid, valid and late message counts per minute."""
    output_dir = new_output_path(spark, "event_quality_stream")
    table = event_quality_table(spark, f"{output_dir}/table")
    run(
        start_event_quality_stream(
            inputs.load_message_stream(spark, data_dir),
            table,
            f"{output_dir}/checkpoint",
            live=False,
        )
    )
    return table.read()


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored payments to a file-backed topic, and read the messages back as a consumer."""
    topic = FolderTopic(new_output_path(spark, "publish_transactions"))
    publish_payments(read_table(spark, data_dir, "payments"), topic)
    decoded_df = topic.read(spark).select(
        col("msg_key").cast("string"), col("msg_value").cast("string")
    )
    parsed_df = decoded_df.select(
        "*",
        json_tuple("msg_value", "transaction_id", "timestamp").alias(
            "transaction_id", "time"
        ),
    )
    return parsed_df.select(
        "transaction_id",
        parse_wire_time(col("time")).alias("event_ts"),
        *decoded_df.columns,
    )


def _create_writable_payments_table(
    spark: SparkSession, data_dir: str, folder: str
) -> AppendTable:
    """Copy the stored payments into a new table that loads can append to, since the data directory is read-only."""
    table = payments_table(spark, f"{folder}/payments")
    table.load(read_table(spark, data_dir, "payments"))
    return table


def payments_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream new transactions from the topic into the payments table, and return the updated table."""
    output_dir = new_output_path(spark, "payments_stream_load")
    table = _create_writable_payments_table(spark, data_dir, output_dir)
    run(
        start_payments_load_stream(
            inputs.load_message_stream(spark, data_dir),
            table,
            f"{output_dir}/checkpoint",
            live=False,
        )
    )
    return table.read()


def payments_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the import lines into the payments table, and return each line's outcome."""
    output_dir = new_output_path(spark, "payments_file_load")
    table = _create_writable_payments_table(spark, data_dir, output_dir)
    rejected_table = rejected_lines_table(spark, f"{output_dir}/rejected")
    return load_lines(
        read_table(spark, data_dir, "payment_imports"), table, rejected_table
    )


def time_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payments partitioned by hour, and return summary statistics for each partition."""
    table = _create_writable_payments_table(
        spark, data_dir, new_output_path(spark, "time_partitioned_table")
    )
    _, now = inputs.load_payments_with_max_time(spark, data_dir)
    return (
        table.read()
        .groupBy(truncate_to_period("event_ts", HOUR).alias("chunk_start"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("user_id").alias("user_count"),
            F.sum("amount").alias("total_amount"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            count_if(col("event_ts") >= now - ANALYSIS_LOOKBACK).alias("recent_rows"),
        )
    )


def store_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the import lines and then the topic, and return hourly partition statistics with rows added per source."""
    output_dir = new_output_path(spark, "store_ingest")
    table = _create_writable_payments_table(spark, data_dir, output_dir)
    rejected_table = rejected_lines_table(spark, f"{output_dir}/rejected")
    file_outcomes_df = load_lines(
        read_table(spark, data_dir, "payment_imports"), table, rejected_table
    )
    pre_stream_df = table.read()
    run(
        start_payments_load_stream(
            inputs.load_message_stream(spark, data_dir),
            table,
            f"{output_dir}/checkpoint",
            live=False,
        )
    )

    stored_df = table.read()
    hour_start = truncate_to_period("event_ts", HOUR).alias("chunk_start")
    hourly_stats_df = stored_df.groupBy(hour_start).agg(
        count("*").alias("row_count"),
        count_distinct("user_id").alias("user_count"),
        F.sum("amount").alias("total_amount"),
        count_if(col("is_fraud") == 1).alias("fraud_count"),
    )
    subsets = {
        "file_rows": file_outcomes_df.where("outcome = 'inserted'"),
        "earlier_rows": pre_stream_df,
        "recent_rows": read_trailing_window(
            table, get_max_time(stored_df), ANALYSIS_LOOKBACK
        ),
    }
    for name, subset_df in subsets.items():
        hourly_stats_df = hourly_stats_df.join(
            subset_df.groupBy(hour_start).agg(count("*").alias(name)),
            "chunk_start",
            "left",
        ).fillna(0, [name])
    insert_counts = "file_rows", (col("row_count") - col("earlier_rows")).alias(
        "topic_rows"
    )
    return hourly_stats_df.select(
        "chunk_start",
        "row_count",
        *insert_counts,
        "user_count",
        "total_amount",
        "fraud_count",
        "recent_rows",
    )
