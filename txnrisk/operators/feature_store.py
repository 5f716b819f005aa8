"""Read velocity windows from the feature store for serving and training."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from txnrisk.functions.clock import DAY
from txnrisk.operators.joins import LookupTable, asof_join
from txnrisk.operators.timeline import filter_lookback

METRIC_COLUMNS = (
    "txn_count_10m",
    "total_amount_10m",
    "unique_merchants_10m",
    "unique_countries_10m",
)
WINDOW_COLUMNS = ("window_start", "window_end", *METRIC_COLUMNS)
TRAINING_LOOKBACK = 30 * DAY


def get_latest_windows(
    store_df: DataFrame, since: datetime | None = None, until: datetime | None = None
) -> DataFrame:
    """Return each user's latest window by start time, optionally among those starting in ``[since, until)``.

    Spark keeps only one window per user and task before the shuffle, so high-volume users do not cause skew.
    """
    window_start = col("window_start")
    if since is not None:
        store_df = store_df.where(window_start >= since)
    if until is not None:
        store_df = store_df.where(window_start < until)
    recency_rank = row_number().over(
        Window.partitionBy("user_id").orderBy(window_start.desc())
    )
    return (
        store_df.withColumn("_age", recency_rank)
        .where("_age = 1")
        .select("user_id", *WINDOW_COLUMNS)
    )


def build_serving_snapshot(store_df: DataFrame) -> LookupTable:
    """Materialize the latest windows as a lookup table that can be reused across request batches."""
    return LookupTable.of(get_latest_windows(store_df), ["user_id"])


def with_latest_window(requests_df: DataFrame, snapshot: LookupTable) -> DataFrame:
    """Add each requesting user's latest window and a ``found`` flag."""
    return snapshot.attach(requests_df, spread_by="request_id").withColumn(
        "found", col("window_start").isNotNull()
    )


def with_closed_window(
    df: DataFrame, store_df: DataFrame, time_col: str = "event_ts"
) -> DataFrame:
    """Add the user's latest window that ended at or before each row's timestamp, which prevents data leakage."""
    return asof_join(
        df,
        store_df.select("user_id", *WINDOW_COLUMNS),
        "user_id",
        time_col,
        ["window_end", "window_start"],
    )


def with_started_window(
    df: DataFrame, store_df: DataFrame, time_col: str = "event_ts"
) -> DataFrame:
    """Add the user's latest window that started at or before each row's timestamp. It may include later payments."""
    return asof_join(
        df,
        store_df.select("user_id", *WINDOW_COLUMNS),
        "user_id",
        time_col,
        ["window_start"],
    )


def build_training_rows(
    payments_df: DataFrame, store_df: DataFrame, now: datetime
) -> DataFrame:
    """Join the last 30 days of payments to their stored metrics, filling null labels and metrics with 0."""
    recent_df = filter_lookback(payments_df, now, TRAINING_LOOKBACK).select(
        "transaction_id",
        "user_id",
        "event_ts",
        "amount",
        "merchant_cat",
        "country",
        "is_fraud",
    )
    return (
        with_started_window(recent_df, store_df)
        .select(*recent_df.columns, *METRIC_COLUMNS)
        .fillna(0, ["is_fraud", *METRIC_COLUMNS])
    )
