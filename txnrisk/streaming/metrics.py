"""Streaming jobs that maintain health metrics.

By default there is no watermark and all late rows are counted, because the state is only a few counters per window.
Setting ``allowed_lateness`` adds a watermark that evicts the state of older windows, and ``run`` warns about dropped rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, window
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.clock import MINUTE, interval_text, shift_timestamp
from txnrisk.operators.messages import classify, quality_counters
from txnrisk.operators.service_metrics import (
    METRIC_STEP,
    METRIC_WINDOW,
    compute_alert_rate_from_steps,
    compute_traffic_per_step,
)
from txnrisk.sources.batch_tables import KeyedTable
from txnrisk.streaming.runner import start


def alert_rate_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of alert rates per sliding window."""
    schema = (
        "window_end timestamp, requests bigint, alerts bigint, alert_rate_pct double"
    )
    return KeyedTable(spark, path, schema, key=("window_end",))


def event_quality_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of the topic's data quality counts per minute of arrival time."""
    schema = """
        minute_start timestamp, messages bigint, invalid_json bigint, incomplete bigint, bad_time bigint,
        valid bigint, late bigint
    """
    return KeyedTable(spark, path, schema, key=("minute_start",))


def _with_optional_watermark(
    df: DataFrame, time_column: str, allowed_lateness: timedelta | None
) -> DataFrame:
    return (
        df
        if allowed_lateness is None
        else df.withWatermark(time_column, interval_text(allowed_lateness))
    )


def start_alert_rate_stream(
    score_log_df: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    live: bool = True,
    allowed_lateness: timedelta | None = None,
) -> StreamingQuery:
    """Start a stream that upserts the five-minute windows whose rate of high-risk scores has changed.

    Requests are pre-aggregated into non-overlapping 15-second steps, stored in a subfolder of the table. Each
    micro-batch recomputes the windows that contain an updated step, reading only the date partitions they cover.
    """
    schema = "step_start timestamp, requests bigint, alerts bigint"
    steps_table = KeyedTable(
        table.spark, f"{table.path}/steps", schema, "step_start", key=("step_start",)
    )
    range_bounds = explode(
        array(
            *(
                shift_timestamp("step_start", offset)
                for offset in (-METRIC_WINDOW, METRIC_WINDOW)
            )
        )
    )

    def update_windows(updated_steps_df: DataFrame, _: str) -> None:
        steps_table.upsert(updated_steps_df)
        nearby_steps_df = steps_table.read(
            steps_table.chunks_of(
                updated_steps_df.select(range_bounds.alias("step_start"))
            )
        )
        table.upsert(
            compute_alert_rate_from_steps(nearby_steps_df).join(
                compute_alert_rate_from_steps(updated_steps_df),
                "window_end",
                "left_semi",
            )
        )

    step_counts_df = compute_traffic_per_step(
        _with_optional_watermark(score_log_df, "scored_at", allowed_lateness)
    )
    return start(
        step_counts_df, update_windows, checkpoint, METRIC_STEP if live else None
    )


def start_event_quality_stream(
    messages_df: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    live: bool = True,
    allowed_lateness: timedelta | None = None,
) -> StreamingQuery:
    """Start a stream that upserts per-minute counts of malformed, incomplete, bad-timestamp, valid and late messages."""
    classified_df = _with_optional_watermark(
        classify(messages_df), "arrived_at", allowed_lateness
    )
    window_counts_df = classified_df.groupBy(
        window("arrived_at", interval_text(MINUTE))
    ).agg(*quality_counters())
    minute_counts_df = window_counts_df.withColumn(
        "minute_start", col("window.start")
    ).drop("window")
    return start(
        minute_counts_df,
        lambda batch_df, _: table.upsert(batch_df),
        checkpoint,
        METRIC_STEP if live else None,
    )
