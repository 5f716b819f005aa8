from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    parse_utc,
    make_messages_df,
    make_payment,
    make_payments_df,
    collect_dicts,
    table,
    collect_tuples,
)
from txnrisk.functions.clock import DAY, HOUR, MICROSECOND, MINUTE
from txnrisk.operators import baselines, feature_store, rollups, velocity
from txnrisk.operators.joins import LookupTable
from txnrisk.sources import schemas
from txnrisk.sources.tables import create_local_dataframe

NOW = parse_utc("12:00")
YESTERDAY = "2026-01-09 08:00"


@pytest.fixture(scope="module")
def history(spark):
    burst_user_payments = [
        ("2026-01-08 08:00", 100),
        *[(YESTERDAY, 100)] * 3,
        ("11:30", 50),
        ("11:50", 600),
        ("11:59", 600),
    ]
    rows = [
        make_payment("bursting", time, amount) for time, amount in burst_user_payments
    ]
    rows += [make_payment("new", "11:55", 20), make_payment("idle", YESTERDAY)]
    rows += [
        *[make_payment("steady", YESTERDAY, 10)] * 18,
        make_payment("steady", "11:58", 10),
    ]
    rows += [
        make_payment("refunded", YESTERDAY, 5),
        make_payment("refunded", YESTERDAY, -5),
        make_payment("refunded", "12:00", 5),
    ]
    return make_payments_df(spark, rows)


def test_velocity_signals_compare_10_minute_window_with_30_day_baseline(history):
    columns = (
        "txn_count_10m",
        "velocity_ratio",
        "amount_spike_ratio",
        "high_velocity_flag",
        "amount_spike_flag",
    )
    assert collect_tuples(
        velocity.compute_velocity_signals(history, NOW), "user_id", *columns
    ) == [
        ("bursting", 2, 144.0, 6.0, 1, 1),
        ("new", 1, None, None, None, None),
        ("refunded", 1, 72.0, None, 1, None),
        ("steady", 1, 8.0, pytest.approx(1 / 18), 0, 0),
    ]


def test_ratio_equal_to_threshold_is_not_flagged(spark):
    baseline_amounts = {"level": "0.21", "above": "0.21", "negative": "-0.21"}
    recent_amounts = {"level": "1.05", "above": "1.06", "negative": "-1.06"}
    rows = [
        make_payment(user, YESTERDAY, amount)
        for user, amount in baseline_amounts.items()
    ]
    rows += [make_payment(user, NOW, amount) for user, amount in recent_amounts.items()]
    flags = collect_tuples(
        velocity.compute_velocity_signals(make_payments_df(spark, rows), NOW),
        "user_id",
        "amount_spike_flag",
    )
    assert flags == [("above", 1), ("level", 0), ("negative", 1)]


def test_baselines_average_active_days_only(history):
    actual = {
        row.pop("user_id"): list(row.values())
        for row in collect_dicts(baselines.compute_historical_baseline(history, NOW))
    }
    assert actual["bursting"] == pytest.approx([2, 2**0.5, 200, 290])
    assert actual["idle"] == [1, None, 1, 1]
    assert "new" not in actual


def test_request_baselines_are_computed_as_of_request_time(spark, any_size):
    boundary_times = [
        NOW - duration + offset * MICROSECOND
        for duration in (30 * DAY, HOUR)
        for offset in (-1, 0, 1)
    ]
    payment_times = [*boundary_times, *(NOW - 7 * i * HOUR for i in range(120))]
    payments_df = make_payments_df(
        spark,
        [make_payment("ana", time, i - 3) for i, time in enumerate(payment_times)],
    )
    request_times = [
        NOW,
        NOW - MICROSECOND,
        parse_utc("01:00"),
        parse_utc("00:00"),
        NOW - 20 * DAY,
        NOW + 29 * DAY,
        NOW + 40 * DAY,
    ]
    requests = [("ana", request_time) for request_time in request_times] + [
        ("Ana", NOW),
        (None, NOW),
    ]
    schema = "request_id bigint, user_id string, received_at timestamp"
    requests_df = create_local_dataframe(
        spark, [(i, *request) for i, request in enumerate(requests)], schema
    )

    actual = collect_dicts(
        baselines.compute_request_baselines(requests_df, payments_df), "request_id"
    )
    assert [row["found"] for row in actual] == [True] * 6 + [False] * 3
    for row, request_time in zip(actual[:6], request_times, strict=False):
        (expected,) = collect_dicts(
            baselines.compute_historical_baseline(payments_df, request_time)
        )
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_window_features_include_rows_with_tied_timestamps(spark):
    payments_df = make_payments_df(
        spark,
        [
            make_payment("ana", time)
            for time in ("10:00", "11:00", "11:00", "11:00:00.000001")
        ],
    )
    counts = collect_dicts(velocity.with_rolling_counts(payments_df), "transaction_id")
    assert [row["txn_count_1h"] for row in counts] == [1, 3, 3, 3]
    gaps = collect_dicts(
        velocity.with_seconds_since_last(payments_df), "transaction_id"
    )
    assert [row["seconds_since_last"] for row in gaps] == [None, 3600, 0, 1e-6]


def test_amount_zscore_is_null_without_variance(spark):
    amounts = [
        ("alone", 5),
        *[("flat", "0.1")] * 3,
        ("varied", 1),
        ("varied", 2),
        ("varied", 3),
    ]
    zscores_df = velocity.with_amount_zscore(
        make_payments_df(
            spark, [make_payment(user, NOW, amount) for user, amount in amounts]
        )
    )
    assert [
        row["amount_zscore"] for row in collect_dicts(zscores_df, "transaction_id")
    ] == [None] * 4 + [-1, 0, 1]


def test_point_in_time_signals_detect_card_testing_burst(spark, any_size):
    baseline_rows = [
        make_payment("ana", NOW - days * DAY, 30, merchant_id="grocer", country="IN")
        for days in (1, 2, 30, 31)
    ]
    burst_rows = [
        make_payment("ana", NOW - i * MINUTE / 20, 2, merchant_id=f"shop{i % 7}")
        for i in range(60)
    ]
    future_rows = [
        make_payment("ana", NOW + MICROSECOND, 999, merchant_id="later", country="US")
    ]
    payments_df = make_payments_df(spark, baseline_rows + burst_rows + future_rows)
    (actual,) = (
        row
        for row in collect_dicts(velocity.with_point_in_time_signals(payments_df))
        if row["event_ts"] == NOW
    )
    (expected,) = collect_dicts(velocity.compute_velocity_signals(payments_df, NOW))
    assert (
        actual["txn_count_10m"],
        actual["unique_merchants_10m"],
        actual["unique_countries_10m"],
    ) == (60, 7, 0)
    assert (actual["velocity_ratio"], actual["amount_spike_ratio"]) == (60 * 144, 4)
    assert all(
        actual[name] == value for name, value in expected.items() if name in actual
    )


def test_distinct_counts_deduplicate_across_hour_boundaries(spark):
    rows = [
        make_payment(
            "ana",
            hour + minutes * MINUTE,
            merchant_cat=f"kind{minutes % 4}",
            country=f"C{minutes % 3}",
        )
        for hour in (NOW, parse_utc("1969-12-31 23:00"))
        for minutes in range(-15, 75)
        if minutes % 7
    ]
    events_df = make_payments_df(spark, rows).withColumn(
        "amount", col("amount").cast("double")
    )
    expected_df = rollups.compute_streaming_velocity(events_df, exact=True)
    assert_same_rows(
        rollups.compute_sliding_velocity(events_df).toArrow(), expected_df.toArrow()
    )


def test_training_rows_fill_nulls_in_numeric_columns_only(spark):
    velocity_rows = [
        {
            "user_id": "ana",
            "window_start": NOW - 99 * DAY,
            "window_end": NOW - 98 * DAY,
            "txn_count_10m": 4,
        }
    ]
    payments_df = make_payments_df(
        spark,
        [
            make_payment("ana", NOW - 30 * DAY),
            make_payment("bo", NOW),
            make_payment("bo", NOW - 31 * DAY),
        ],
    )
    training_df = feature_store.build_training_rows(
        payments_df, table(spark, schemas.VELOCITY_STORE, velocity_rows), NOW
    )
    actual = collect_tuples(
        training_df,
        "user_id",
        "country",
        "is_fraud",
        "txn_count_10m",
        "total_amount_10m",
    )
    assert actual == [("ana", None, 0, 4, Decimal(0)), ("bo", None, 0, 0, Decimal(0))]


def test_prune_removes_inactive_users_regardless_of_lookup_size(
    spark, history, any_size
):
    active_users = LookupTable.of(
        create_local_dataframe(spark, [("steady",), ("new",)], "user_id string"),
        ["user_id"],
    )
    assert (
        collect_tuples(active_users.prune(history, "transaction_id"), "user_id")
        == [("new",)] + [("steady",)] * 19
    )
    assert (
        active_users.exclude(history, "transaction_id").count() == history.count() - 20
    )


def test_backtest_counts_flags_on_labelled_payments(spark):
    rows = [make_payment(user, YESTERDAY, 10, is_fraud=0) for user in ("ana", "bo")]
    rows += [
        make_payment("ana", "11:00", 51, is_fraud=1),
        make_payment("bo", "11:00", 50, is_fraud=0),
    ]
    rows += [
        make_payment("new", "11:00", 99, is_fraud=1),
        make_payment("ana", "11:01", 99),
    ]
    backtest_df = velocity.backtest_flags(make_payments_df(spark, rows))
    assert collect_tuples(backtest_df, *backtest_df.columns) == [
        ("amount_spike_flag", 1, 1, 0.2, 1.0, 0.5),
        ("high_velocity_flag", 2, 1, 0.4, 0.5, 0.5),
    ]
