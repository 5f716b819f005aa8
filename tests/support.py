"""Test data builders and helpers for comparing results with DuckDB."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.types import StructType

from txnrisk.sources import schemas
from txnrisk.sources.tables import create_local_dataframe


def parse_utc(text):
    """Parse an ISO string as a UTC timestamp. The date defaults to 2026-01-10 if only a time is given."""
    return datetime.fromisoformat(
        text if "-" in text else f"2026-01-10 {text}"
    ).replace(tzinfo=UTC)


def table(spark, schema, records):
    """Build a DataFrame from dicts, filling missing columns with null."""
    column_names = StructType.fromDDL(schema).names
    return create_local_dataframe(
        spark,
        [[record.get(name) for name in column_names] for record in records],
        schema,
    )


def make_payment(user, time, amount=1, **extra_fields):
    event_ts = parse_utc(time) if isinstance(time, str) else time
    return {
        "user_id": user,
        "event_ts": event_ts,
        "amount": Decimal(str(amount)),
        **extra_fields,
    }


def make_payments_df(spark, records):
    records_with_ids = [
        {"transaction_id": f"t{i:04d}", **record} for i, record in enumerate(records)
    ]
    return table(spark, schemas.PAYMENTS, records_with_ids)


def make_event(without=(), **overrides):
    """Return a valid synthetic event as JSON bytes, applying ``overrides`` and omitting the fields in ``without``."""
    body = {
        "transaction_id": "t1",
        "user_id": "ana",
        "timestamp": "2026-01-10T12:00:30Z",
        "amount": 10.0,
        "merchant_id": "shop",
        "merchant_cat": "travel",
        "country": "SG",
        "device_id": "phone",
        "ip_address": "192.0.2.1",
        "is_fraud": 0,
    } | overrides
    return json.dumps(
        {name: value for name, value in body.items() if name not in without}
    ).encode()


def make_messages_df(spark, values, first_offset=0):
    records = [
        {
            "msg_offset": offset,
            "msg_partition": 0,
            "arrived_at": parse_utc("12:01"),
            "msg_value": value,
        }
        for offset, value in enumerate(values, first_offset)
    ]
    return table(spark, schemas.MESSAGES, records)


def collect_dicts(df, *order_by):
    """Collect all rows as dicts with UTC timestamps, sorted by ``order_by`` if given."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns as tuples, sorted by those columns."""
    return [
        tuple(record.values())
        for record in collect_dicts(df.select(*columns), *columns)
    ]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_conf(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in reversed(original_settings.items()):
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@cache
def _connect_database(data_dir):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_sql(sql, data_dir):
    return pa.table(_connect_database(data_dir).sql(sql))


def _values_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_values_equal, actual, expected)
        )
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert [
        (field.name, field.type)
        for field in actual.schema
        if not pa.types.is_list(field.type)
    ] == [
        (field.name, field.type)
        for field in expected.schema
        if not pa.types.is_list(field.type)
    ]
    assert (actual.column_names, actual.num_rows) == (
        expected.column_names,
        expected.num_rows,
    )
    non_float_fields = [
        field for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in non_float_fields
        if not pa.types.is_list(field.type)
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(),
        expected.sort_by(sort_keys).to_pylist(),
        strict=True,
    ):
        assert _values_equal(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row} != {expected_row}"
