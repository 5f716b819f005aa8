import json
from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    parse_utc,
    make_event,
    make_messages_df,
    make_payments_df,
    collect_dicts,
    table,
)
from txnrisk.plans.ingestion import publish_transactions
from txnrisk.sources import schemas
from txnrisk.sources.tables import read_table
from txnrisk.sources.topics import from_kafka_records

# Synthetic, deliberately malformed payloads mapped to their expected decode errors.
UNDECODABLE_MESSAGES = {
    None: "empty",
    b"\xc3(": "not_utf8",
    make_event().replace(b"shop", b"sh\xffp"): "not_utf8",
    b"": "not_json",
    make_event()[:-1]: "not_json",
    make_event() + b" junk": "not_json",
    make_event() + b"]": "not_json",
    make_event() + b"," + make_event(): "not_json",
    make_event().replace(b'"', b"'"): "not_json",
    make_event()[:-1] + b",}": "not_json",
    make_event(amount=float("nan")): "not_json",
    make_event(note="@").replace(b"@", b"\t"): "not_json",
    b"[" + make_event() + b"]": "not_object",
    b"null": "not_object",
    b'"text"': "not_object",
    b"17": "not_object",
}


def test_publish_transactions_preserves_all_rows_and_fields(spark, data_dir):
    payments_by_key = {
        (row["transaction_id"], row["event_ts"]): row
        for row in collect_dicts(read_table(spark, data_dir, "payments"))
    }
    for message in collect_dicts(publish_transactions(spark, data_dir)):
        payload = json.loads(message["msg_value"], parse_float=Decimal)
        payload["event_ts"] = parse_utc(payload.pop("timestamp"))
        assert payload == payments_by_key.pop(
            (message["transaction_id"], message["event_ts"])
        )
        assert message["msg_key"] == payload["user_id"]
    assert not payments_by_key


def test_kafka_records_are_converted_to_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    record = {
        "value": make_event(),
        "topic": "transactions",
        "partition": 0,
        "offset": 0,
        "timestamp": parse_utc("12:01"),
    }
    messages_df = from_kafka_records(table(spark, schema, [record]))
    assert_same_rows(
        messages_df.toArrow(), make_messages_df(spark, [make_event()]).toArrow()
    )
    assert messages_df.dtypes == table(spark, schemas.MESSAGES, []).dtypes
