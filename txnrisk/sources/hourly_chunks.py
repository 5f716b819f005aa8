"""Payments partitioned by hour and clustered by user, so that selective reads and loads touch little data."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, desc, hour, lpad

from txnrisk.functions.clock import HOUR, to_utc_ntz, utc_date
from txnrisk.sources import schemas
from txnrisk.sources.batch_tables import AppendTable


def _format_hour_partition(instant: str) -> Column:
    """Format a timestamp column as a partition value such as ``2025-06-14_09``, which sorts chronologically."""
    return concat_ws("_", utc_date(instant), lpad(hour(to_utc_ntz(instant)), 2, "0"))


def payments_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the payments table at ``path``, partitioned by UTC hour and sorted by user, then event time descending."""
    sort_columns = col("user_id"), desc("event_ts"), col("transaction_id")
    return AppendTable(
        spark, path, schemas.PAYMENTS, "event_ts", _format_hour_partition, sort_columns
    )


def read_trailing_window(
    table: AppendTable, now: datetime, lookback: timedelta, user_id: str | None = None
) -> DataFrame:
    """Read payments from ``now - lookback`` to ``now`` inclusive, scanning only the matching hourly partitions."""
    window_end = now.astimezone(UTC)
    timestamps = [
        window_end - lookback,
        *(window_end - hours * HOUR for hours in range(lookback // HOUR + 1)),
    ]
    pruned_df = table.read([f"{ts.date()}_{ts.hour:02d}" for ts in timestamps])
    payments = pruned_df.where(
        col("event_ts").between(window_end - lookback, window_end)
    )
    return payments if user_id is None else payments.where(col("user_id") == user_id)
