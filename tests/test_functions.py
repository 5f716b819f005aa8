from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, struct

from tests.support import parse_utc, collect_dicts, session_conf
from txnrisk.functions import clock, features, numbers, risk
from txnrisk.sources.tables import create_local_dataframe

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture
def evaluate(spark):
    """Evaluate a column expression on values, in a session time zone with DST and a half-hour offset."""

    def apply(expression, data_type, values):
        df = create_local_dataframe(
            spark, list(enumerate(values)), f"place int, value {data_type}"
        )
        return [
            row["result"]
            for row in collect_dicts(
                df.withColumn("result", expression(col("value"))), "place"
            )
        ]

    with session_conf(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        yield apply


def as_struct(columns):
    return struct(*(column.alias(name) for name, column in columns.items()))


def test_parse_wire_time_requires_offset_without_colon(evaluate):
    expected = {
        "2026-01-10T12:00:00Z": parse_utc("12:00"),
        "2026-01-10T12:00:00.000001+05": parse_utc("07:00:00.000001"),
        "2026-01-10T12:00:00.5-0530": parse_utc("17:30:00.5"),
        "2026-01-10T12:00:00+05:30": None,
        "2026-01-10T12:00:00": None,
        "2026-01-10T12:00:00.1234567Z": None,
        "2026-01-10T12:00:00Z\n": None,
        "2026-02-30T12:00:00Z": None,
        "2026-01-10T24:00:00Z": None,
        "2026-01-10T12:00:60Z": None,
        "": None,
        None: None,
    }
    assert evaluate(clock.parse_wire_time, "string", expected) == list(
        expected.values()
    )


def test_wire_time_round_trips_across_dst_transitions(evaluate):
    timestamps = [
        parse_utc("2026-03-08 02:30"),
        parse_utc("2026-11-01 04:00:00.000010"),
        parse_utc("1969-12-31 23:59:59.999999"),
    ]
    formatted = evaluate(clock.format_wire_time, "timestamp", timestamps)
    assert evaluate(clock.parse_wire_time, "string", formatted) == timestamps


def test_parse_request_clock_preserves_local_time(evaluate):
    expected = {
        "2026-03-08T02:30:00+05:30": datetime(2026, 3, 8, 2, 30),
        "2026-01-10T23:59:59.999999999": datetime(2026, 1, 10, 23, 59, 59),
        "2026-01-10T01:00:00-08": datetime(2026, 1, 10, 1),
        "2026-01-10 01:00:00": None,
        "2026-13-10T01:00:00Z": None,
        "soon": None,
    }
    assert evaluate(clock.parse_request_clock, "string", expected) == list(
        expected.values()
    )


def test_truncation_uses_utc_and_floors_pre_epoch_timestamps(evaluate):
    timestamps = [parse_utc("00:59:59.999999"), parse_utc("1969-12-31 23:30")]
    hours = evaluate(
        lambda value: clock.truncate_to_period(value, clock.HOUR),
        "timestamp",
        timestamps,
    )
    assert hours == [parse_utc("00:00"), parse_utc("1969-12-31 23:00")]
    assert evaluate(clock.utc_date, "timestamp", timestamps) == [
        ts.date() for ts in timestamps
    ]


def test_night_covers_hours_22_through_6_and_monday_is_zero(evaluate):
    timestamps = [
        parse_utc("06:59"),
        parse_utc("07:00"),
        parse_utc("2026-01-11 21:59"),
        parse_utc("2026-01-12 22:00"),
    ]
    actual = evaluate(
        lambda value: as_struct(features.calendar_features(clock.to_utc_ntz(value))),
        "timestamp",
        timestamps,
    )
    assert [tuple(row.values()) for row in actual] == [
        (6, 5, 1, 1),
        (7, 5, 1, 0),
        (21, 6, 1, 0),
        (22, 0, 0, 1),
    ]


def test_relative_time_features_are_non_negative(evaluate):
    actual = evaluate(
        lambda value: as_struct(features.relative_time_features(value)),
        "bigint",
        [-1, 86400 + 7 * 3600],
    )
    assert [tuple(row.values()) for row in actual] == [(23, 6, 1, 1), (7, 1, 0, 0)]


def test_amount_features_at_boundary_values(evaluate):
    actual = evaluate(
        lambda value: as_struct(features.amount_features(value)),
        "double",
        [0.0, -1.0, 9.99, 10.0],
    )
    assert [(row["amount_rounded"], row["is_micro_txn"]) for row in actual] == [
        (1, 1),
        (1, 1),
        (0, 1),
        (1, 0),
    ]
    assert [row["log_amount"] for row in actual[:2]] == [0.0, None]


def test_parse_plain_number_rounds_half_away_from_zero(evaluate):
    expected = {
        "7.125": "7.13",
        "-7.125": "-7.13",
        "007": "7.00",
        "0." + "4" * 60: "0.44",
    }
    expected |= dict.fromkeys(
        [
            "9999999999.995",
            "1,250.00",
            " 1",
            "1\n",
            "1.",
            ".5",
            "+1",
            "1e3",
            "١",
            "",
            None,
        ]
    )
    actual = evaluate(
        lambda text: numbers.parse_plain_number(text, "decimal(12,2)").cast("string"),
        "string",
        expected,
    )
    assert actual == list(expected.values())


def test_card_address_id_avoids_scientific_notation(evaluate):
    expected = {
        100.0: "7_100.0",
        1.25e7: "7_12500000.0",
        2.5e-5: "7_0.000025",
        0.0: "7_0.0",
    }
    expected |= dict.fromkeys([NAN, None], "7_nan")
    assert evaluate(
        lambda value: features.card_address_id(lit(7), value), "double", expected
    ) == [*expected.values()]


def test_device_brand_matches_substrings_and_prefers_last_listed_brand(evaluate):
    expected = {"LG by Samsung": "lg", "Bulgaria": "lg", "IPHONE": "iphone"}
    expected |= dict.fromkeys(["Sóny", "", None], "other")
    assert evaluate(features.device_brand, "string", expected) == list(
        expected.values()
    )


def test_unknown_categories_use_fallback_code(evaluate):
    categories = ["AE", "in", "IN", "IN ", None]
    codes = evaluate(
        lambda category: features.encode_category(category, ["AE", "IN", "XX"], "XX"),
        "string",
        categories,
    )
    assert codes == [0, 2, 1, 2, 2]


def test_feature_vector_fills_null_and_nan_with_zero(evaluate):
    assert evaluate(
        lambda _: features.feature_vector(["value"]), "double", [1.5, NAN, None]
    ) == [[1.5], [0.0], [0.0]]


def test_non_finite_values_become_null(evaluate):
    assert evaluate(numbers.finite, "double", [-1.0, NAN, INFINITY, -INFINITY]) == [
        -1.0,
        None,
        None,
        None,
    ]


def test_risk_level_uses_unrounded_probability(evaluate):
    actual = evaluate(
        lambda value: as_struct(risk.risk_score_columns(value)),
        "double",
        [0.3, 0.7, 0.70001],
    )
    assert [tuple(row.values()) for row in actual] == [
        (0.3, "LOW"),
        (0.7, "MEDIUM"),
        (0.7, "HIGH"),
    ]


def test_top_reasons_breaks_ties_by_feature_order(evaluate):
    (reasons,) = evaluate(
        lambda values: risk.top_reasons(values, "abcd"),
        "array<double>",
        [[0.0, 0.5, -0.5, 0.0]],
    )
    assert [tuple(reason.values()) for reason in reasons] == [
        ("b", 0.5, "increases_fraud_risk"),
        ("c", -0.5, "decreases_fraud_risk"),
        ("a", 0.0, "decreases_fraud_risk"),
    ]
