"""User behaviour queries: rollups, baselines and velocity signals computed from the stored payments."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.jobs.feature_tables import hourly_stats_table
from txnrisk.operators import baselines, rollups, velocity
from txnrisk.operators.timeline import filter_lookback
from txnrisk.plans.inputs import load_payments_with_max_time
from txnrisk.sources.tables import read_table, stream_table
from txnrisk.sources.workspace import new_output_path
from txnrisk.streaming.features import start_hourly_stats
from txnrisk.streaming.runner import run

_PAYMENT_KEY_COLUMNS = ("transaction_id", "event_ts", "user_id")


def _load_recent_payments(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return filter_lookback(
        *load_payments_with_max_time(spark, data_dir), velocity.ANALYSIS_LOOKBACK
    ).select(*_PAYMENT_KEY_COLUMNS, *columns)


def velocity_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users whose payment count or amount in the last ten minutes far exceeds their 30-day baseline."""
    return velocity.compute_velocity_signals(
        *load_payments_with_max_time(spark, data_dir)
    )


def recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each active user's last ten minutes: count, amounts, and distinct merchants, countries and devices."""
    return velocity.compute_recent_activity(
        *load_payments_with_max_time(spark, data_dir)
    )


def daily_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment count and total amount per user and day."""
    return rollups.compute_daily_stats(read_table(spark, data_dir, "payments"))


def user_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment count, amounts and fraud count per user and hour over the full history."""
    return rollups.compute_hourly_stats(read_table(spark, data_dir, "payments"))


def hourly_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``user_hourly_stats`` rollup incrementally by streaming the stored payments."""
    output_dir = new_output_path(spark, "hourly_stats_stream")
    rollup_table = hourly_stats_table(spark, f"{output_dir}/table")
    run(
        start_hourly_stats(
            stream_table(spark, data_dir, "payments"),
            rollup_table,
            f"{output_dir}/checkpoint",
            live=False,
        )
    )
    return rollup_table.read()


def historical_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's daily baseline from their active days in the last 30 days."""
    return baselines.compute_historical_baseline(
        *load_payments_with_max_time(spark, data_dir)
    )


def baseline_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user's daily baseline for each request, as of the time the request was received."""
    requests, payments = (
        read_table(spark, data_dir, name) for name in ("score_requests", "payments")
    )
    return baselines.compute_request_baselines(requests, payments)


def rolling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user's trailing 1-hour and 24-hour payment counts for each payment in the last 25 hours."""
    return velocity.with_rolling_counts(_load_recent_payments(spark, data_dir))


def amount_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-user amount z-score for each payment in the last 25 hours."""
    return velocity.with_amount_zscore(_load_recent_payments(spark, data_dir, "amount"))


def time_since_last_txn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds since the user's previous payment for each payment in the last 25 hours."""
    return velocity.with_seconds_since_last(_load_recent_payments(spark, data_dir))


def point_in_time_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute velocity signals as of each payment's event time, to avoid data leakage in training."""
    payments = read_table(spark, data_dir, "payments").select(
        *_PAYMENT_KEY_COLUMNS, "amount", "merchant_id", "country"
    )
    return velocity.with_point_in_time_signals(payments).drop("merchant_id", "country")


def velocity_flag_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the high-velocity and amount-spike flags over the full history, reporting precision and recall."""
    return velocity.backtest_flags(read_table(spark, data_dir, "payments"))
