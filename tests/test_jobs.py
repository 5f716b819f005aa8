import csv
import json
import sys
import uuid
from decimal import Decimal

import pytest

from tests.support import (
    parse_utc,
    make_messages_df,
    make_payment,
    make_payments_df,
    collect_dicts,
    table,
)
from txnrisk import cli
from txnrisk.jobs import loading
from txnrisk.operators.rollups import compute_hourly_stats, compute_sliding_velocity
from txnrisk.plans.scoring import model_features
from txnrisk.sources import files, hourly_chunks, schemas

NOON = parse_utc("12:00")


@pytest.fixture
def stored(spark, tmp_path):
    payments_table = hourly_chunks.payments_table(spark, str(tmp_path / "payments"))
    payments_table.append(
        make_payments_df(spark, [make_payment("ana", NOON, 5, transaction_id="stored")])
    )
    return payments_table


def test_load_lines_validates_deduplicates_and_is_idempotent(spark, tmp_path, stored):
    cases = [
        ({}, "inserted"),
        ({"ts_text": "2026-01-10T17:00:00+05", "amount_text": "9"}, "duplicate"),
        ({"transaction_id": "stored"}, "duplicate"),
        ({"transaction_id": "stored", "ts_text": "2026-01-11T12:00:00Z"}, "inserted"),
        ({"transaction_id": None}, "inserted"),
        ({"transaction_id": None}, "inserted"),
        ({"transaction_id": "retried", "country": "IND"}, "rejected"),
        ({"transaction_id": "retried", "country": "é😀"}, "inserted"),
        ({"transaction_id": None, "user_id": None}, "rejected"),
        ({"amount_text": "99999999999"}, "rejected"),
        ({"label_text": "01"}, "rejected"),
        ({"ts_text": "2026-01-10T12:00:00"}, "rejected"),
    ]
    valid_line = {
        "transaction_id": "new",
        "user_id": "bo",
        "ts_text": "2026-01-10T12:00:00Z",
        "amount_text": "-7.125",
    }
    lines = [
        {"line_id": i, **valid_line, **overrides}
        for i, (overrides, _) in enumerate(cases)
    ]
    imports_df = table(spark, schemas.PAYMENT_IMPORTS, lines + lines[3:9])
    rejected_table = loading.rejected_lines_table(spark, str(tmp_path / "rejected"))

    outcomes = collect_dicts(
        loading.load_lines(imports_df, stored, rejected_table), "line_id"
    )
    assert [row["outcome"] for row in outcomes] == [outcome for _, outcome in cases]
    assert (outcomes[0]["amount"], outcomes[0]["is_fraud"], outcomes[6]["amount"]) == (
        Decimal("-7.13"),
        0,
        None,
    )
    loaded_rows = collect_dicts(stored.read(), "transaction_id", "event_ts")
    assert len(loaded_rows) == 6
    assert (
        len(
            {
                uuid.UUID(row["transaction_id"])
                for row in loaded_rows
                if "-" in row["transaction_id"]
            }
        )
        == 2
    )

    loading.load_lines(imports_df, stored, rejected_table)
    assert collect_dicts(stored.read(), "transaction_id", "event_ts") == loaded_rows
    invalid_df = imports_df.distinct().where("line_id = 6 OR line_id > 7")
    assert collect_dicts(rejected_table.read(), "line_id") == collect_dicts(
        invalid_df, "line_id"
    )


def test_kafka_backlog_starts_from_earliest_offset(spark, monkeypatch):
    monkeypatch.setattr(
        cli.KafkaTopic,
        "stream",
        lambda _topic, _spark, start, **_limits: sys.exit(start),
    )
    with pytest.raises(SystemExit, match="earliest"):
        cli.main(
            [
                "stream-velocity",
                "--kafka",
                "host:9092",
                "--table",
                "none",
                "--checkpoint",
                "none",
                "--backlog",
            ]
        )


def test_model_comparison_matches_for_parquet_and_csv_holdouts(
    spark, small_data_dir, tmp_path
):
    holdout_df = model_features(spark, small_data_dir)
    holdout_df.write.parquet(str(tmp_path / "holdout.parquet"))
    files.write_csv(holdout_df, str(tmp_path / "holdout.csv"))
    model_args = [
        "--candidate",
        small_data_dir,
        "candidate",
        "--baseline",
        small_data_dir,
        "baseline",
    ]
    reports = []
    for suffix in ("parquet", "csv"):
        report_path = tmp_path / f"{suffix}.json"
        cli.main(
            [
                "compare",
                *model_args,
                "--holdout",
                str(tmp_path / f"holdout.{suffix}"),
                "--report",
                str(report_path),
            ]
        )
        reports.append(json.loads(report_path.read_text()))
    assert list(reports[0]) == ["candidate_auprc", "baseline_auprc", "delta", "promote"]
    assert reports[0] == pytest.approx(reports[1])
