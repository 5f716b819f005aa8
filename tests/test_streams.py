"""Test that streaming results match batch results regardless of micro-batching, restarts and replays."""

import os
import signal
import time

import pytest

from tests.support import (
    assert_same_rows,
    parse_utc,
    make_event,
    make_messages_df,
    collect_dicts,
    run_sql,
    table,
)
from txnrisk.functions.clock import MINUTE
from txnrisk.plans import ingestion_sql, scoring, scoring_sql
from txnrisk.sources import schemas
from txnrisk.sources.hourly_chunks import payments_table
from txnrisk.sources.tables import stream_table


def make_event_at_minute(minute, **fields):
    return make_event(timestamp=f"2026-01-10T12:{minute:02d}:00Z", **fields)


def wait_until(condition, timeout_seconds=90):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def make_requests_df(spark, *id_time_pairs):
    """Build scoring requests for a single user from ``(request_id, received_at)`` pairs."""
    fields = {
        "transaction_id": "t",
        "user_id": "ana",
        "amount": 5.0,
        "merchant_cat": "travel",
        "country": "SG",
    }
    requests = [
        {
            "request_id": key,
            "received_at": parse_utc(ts),
            "ts_text": "2026-01-10T12:00:45",
        }
        for key, ts in id_time_pairs
    ]
    return table(
        spark, schemas.SCORE_REQUESTS, [request | fields for request in requests]
    )


@pytest.mark.parametrize("requests", ["score_requests", "live_requests"])
def test_stream_replay_joins_each_request_to_its_point_in_time_window(
    spark, data_dir, requests, monkeypatch
):
    def patched_stream_table(session, directory, name):
        return stream_table(
            session, directory, name.replace("score_requests", requests)
        )

    expected_sql = f"""
        WITH known AS (
            SELECT request_id, time_bucket(INTERVAL 1 MINUTE, event_ts) AS window_start, true AS live, count(*) AS n
            FROM {requests} r, ({ingestion_sql.VALID_EVENTS}) e JOIN txn_messages USING (msg_partition, msg_offset)
            WHERE r.user_id = e.user_id AND arrived_at <= received_at GROUP BY 1, 2
            UNION ALL
            SELECT request_id, window_start, false, txn_count_10m
            FROM {requests} JOIN velocity_store USING (user_id) WHERE window_end <= received_at
        )
        SELECT request_id, window_start, coalesce(n, 0) AS txn_count_10m
        FROM ({scoring_sql.SERVING_FEATURES.replace("score_requests", requests)}) LEFT JOIN known USING (request_id)
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY window_start DESC, live DESC) = 1
    """
    monkeypatch.setattr(scoring, "stream_table", patched_stream_table)
    responses_df = scoring.live_score_stream(spark, data_dir)
    windows_df = responses_df.select("request_id", "window_start", "txn_count_10m")
    assert_same_rows(windows_df.toArrow(), run_sql(expected_sql, data_dir))
    assert all(
        0 <= row["fraud_probability"] <= 1 for row in collect_dicts(responses_df)
    )
