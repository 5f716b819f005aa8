"""Streaming jobs that score requests as they arrive."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.clock import SECOND
from txnrisk.models.payment_features import (
    invalid_requests,
    build_serving_features,
    filter_valid_requests,
)
from txnrisk.models.responses import with_prediction
from txnrisk.models.trees import TreeModel
from txnrisk.operators.feature_store import build_serving_snapshot, with_latest_window
from txnrisk.operators.messages import valid_events
from txnrisk.sources import schemas
from txnrisk.sources.batch_tables import AppendTable, KeyedTable
from txnrisk.streaming.features import start_velocity
from txnrisk.streaming.runner import start
from txnrisk.streaming.serving_state import ServingState

SCORING_TRIGGER = SECOND

_RESPONSE_SCHEMA = """
    request_id bigint, transaction_id string, user_id string, window_start timestamp, txn_count_10m bigint,
    fraud_probability double, risk_level string
"""


@dataclass(frozen=True)
class ScoringTables:
    """Output tables of a scoring stream. Each response also records the velocity window used to score it."""

    responses: AppendTable
    alerts: AppendTable
    invalid_requests: AppendTable

    @classmethod
    def in_folder(cls, spark: SparkSession, base_path: str) -> Self:
        """Return the three tables, each stored in a subfolder of ``base_path``."""
        return cls(
            AppendTable(spark, f"{base_path}/responses", _RESPONSE_SCHEMA),
            AppendTable(spark, f"{base_path}/alerts", _RESPONSE_SCHEMA),
            AppendTable(
                spark,
                f"{base_path}/invalid_requests",
                f"{schemas.SCORE_REQUESTS}, fault string",
            ),
        )


def _score_and_write_batch(
    requests_df: DataFrame,
    join_window: Callable[[DataFrame], DataFrame],
    model: TreeModel,
    tables: ScoringTables,
    batch_label: str,
) -> None:
    scored_df = with_prediction(
        build_serving_features(
            join_window(filter_valid_requests(requests_df)), model.card.vocabulary
        ),
        model,
    )
    outputs = (
        (tables.invalid_requests, invalid_requests(requests_df)),
        (tables.responses, scored_df.persist()),
        (tables.alerts, scored_df.where("risk_level = 'HIGH'")),
    )
    try:
        for table, output_df in outputs:
            if not output_df.isEmpty():
                table.append(output_df, once=batch_label)
    finally:
        scored_df.unpersist()


def start_scoring_stream(
    requests_df: DataFrame,
    windows_df: DataFrame,
    model: TreeModel,
    tables: ScoringTables,
    checkpoint: str,
    live: bool = True,
) -> StreamingQuery:
    """Start a stream that scores each request exactly once, using a snapshot of the velocity windows taken at startup."""
    snapshot = build_serving_snapshot(windows_df)

    def score_batch(batch_df: DataFrame, batch_label: str) -> None:
        _score_and_write_batch(
            batch_df,
            lambda valid_df: with_latest_window(valid_df, snapshot),
            model,
            tables,
            batch_label,
        )

    return start(
        requests_df, score_batch, checkpoint, SCORING_TRIGGER if live else None
    )


def start_live_scoring_streams(
    messages_df: DataFrame,
    requests_df: DataFrame,
    windows_table: KeyedTable,
    model: TreeModel,
    tables: ScoringTables,
    checkpoint: str,
    live: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the velocity stream and a scoring stream that processes messages and requests in arrival order.

    Features are point-in-time correct: each request uses its user's latest window as of the time it was received,
    including every message that had arrived by then, regardless of event time, and none that arrived later. This
    holds for both backlogs and live traffic, and scoring does not wait for the velocity stream's next micro-batch.
    """
    state = ServingState.in_folder(
        windows_table.spark, f"{checkpoint}/serving", windows_table.read()
    )

    def score_batch(batch_df: DataFrame, batch_label: str) -> None:
        batch_events_df, batch_requests_df = (
            batch_df.where(col(record_type).isNotNull()).select(f"{record_type}.*")
            for record_type in ("event", "request")
        )
        versions_df = state.versions(
            batch_events_df.select("user_id").union(
                batch_requests_df.select("user_id")
            ),
            batch_events_df,
        )
        _score_and_write_batch(
            batch_requests_df,
            lambda valid_df: state.with_window(valid_df, versions_df),
            model,
            tables,
            batch_label,
        )
        state.advance(versions_df, batch_label)

    input_df = valid_events(messages_df).select(struct("*").alias("event"))
    input_df = input_df.unionByName(
        requests_df.select(struct("*").alias("request")), allowMissingColumns=True
    )
    velocity_query = start_velocity(
        messages_df, windows_table, f"{checkpoint}/features", live
    )
    try:
        return velocity_query, start(
            input_df,
            score_batch,
            f"{checkpoint}/scoring",
            SCORING_TRIGGER if live else None,
        )
    except Exception:
        velocity_query.stop()
        raise
