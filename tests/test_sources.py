from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_same_rows,
    parse_utc,
    make_payment,
    make_payments_df,
    collect_dicts,
    session_conf,
    collect_tuples,
)
from txnrisk.functions.clock import DAY, HOUR, MINUTE
from txnrisk.sources import files, hourly_chunks, schemas, storage, workspace
from txnrisk.sources.batch_tables import MERGE_FACTOR, AppendTable, KeyedTable
from txnrisk.sources.tables import create_local_dataframe

SCHEMA = "name string, seen timestamp, value int"
NOON = parse_utc("12:00")

# Synthetic edge-case strings for these tests.
EDGE_CASE_NAMES = ["ana", "ana ", " ana", "Ana", "aná", ""]
EDGE_CASE_NAMES += [
    'say "hi", twice',
    "two\nlines",
    "a\r\nb",
    "back\\slash",
    "x" * 3000,
]


@pytest.fixture
def rows(spark):
    return lambda *records: create_local_dataframe(spark, records, SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "table"), SCHEMA, "seen", key=("name", "seen")
    )


@pytest.fixture
def awkward_payments(spark):
    records = [
        make_payment(
            text, "12:00:00.000001", "-1234567890.12", merchant_cat=text, is_fraud=1
        )
        for text in EDGE_CASE_NAMES
    ]
    return make_payments_df(spark, [*records, make_payment("sparse", NOON - 29 * DAY)])


def test_upsert_replaces_whole_rows_and_is_idempotent(keyed, rows):
    assert keyed.read().count() == 0
    keyed.upsert(rows(("a", NOON, 1), ("b", NOON, 2), ("a", NOON + DAY, 3)))
    for _ in range(2):
        keyed.upsert(rows(("a", NOON, None), ("c", NOON, 4)))
    assert collect_tuples(keyed.read(), "name", "value") == [
        ("a", None),
        ("a", 3),
        ("b", 2),
        ("c", 4),
    ]
    assert collect_tuples(keyed.read([date(2026, 1, 11)]), "name", "value") == [
        ("a", 3)
    ]


def test_failed_write_leaves_table_unchanged(spark, keyed, rows):
    keyed.upsert(rows(("a", NOON, 1)))
    failing_df = spark.range(8).withColumns(
        {"name": lit("a"), "seen": lit(NOON), "value": 1 / col("id")}
    )
    with pytest.raises(PySparkException):
        keyed.upsert(failing_df)
    assert collect_tuples(keyed.read(), "value") == [(1,)]
    keyed.upsert(rows(("a", NOON, 2)))
    assert collect_tuples(keyed.read(), "value") == [(2,)]


def test_batches_are_committed_when_success_markers_are_disabled(spark, keyed, rows):
    with session_conf(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        keyed.load(rows(("a", NOON, 1)))
    assert (keyed.read().count(), keyed.read(chunks=[]).count()) == (1, 0)


def test_replace_where_overwrites_all_rows_matching_predicate(keyed, rows):
    keyed.upsert(rows(("a", NOON, 1), ("b", NOON, 2), ("b", NOON + HOUR, 3)))
    keyed.replace_where(rows(("a", NOON, 5)), col("seen") == NOON)
    assert collect_tuples(keyed.read(), "name", "value") == [("a", 5), ("b", 3)]


def test_compaction_preserves_rows_and_returns_obsolete_directories(keyed, rows):
    for value in range(3):
        keyed.upsert(rows(("a", NOON, value), (f"only{value}", NOON, value)))
    rows_before = collect_tuples(keyed.read(), "name", "value")
    obsolete_dirs = keyed.compact()
    assert len(obsolete_dirs) == 3 and all(
        Path(directory).is_dir() for directory in obsolete_dirs
    )
    assert not any(
        directory in file
        for directory in obsolete_dirs
        for file in keyed.read().inputFiles()
    )
    assert collect_tuples(keyed.read(), "name", "value") == rows_before
    keyed.upsert(rows(("a", NOON, 9)))
    assert collect_tuples(keyed.read(), "name", "value") == [("a", 9), *rows_before[1:]]


def test_append_with_idempotency_key_skips_replays_even_after_compaction(
    spark, tmp_path, rows
):
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA)
    for idempotency_key in ("stream-0", "stream-1", "stream-1"):
        table.append(rows(("a", NOON, 1)), once=idempotency_key)
    table.compact()
    table.append(rows(("a", NOON, 1)), once="stream-1")
    assert table.read().count() == 2


def test_auto_compaction_merges_small_batches_without_restoring_deleted_rows(
    keyed, rows
):
    keyed.load(rows(("gone", NOON, 0), ("old", NOON - DAY, 0)))
    keyed.replace_where(rows(("a", NOON, 0)), col("seen") == NOON)
    for value in range(MERGE_FACTOR):
        keyed.upsert(rows(("a", NOON, value)))
    assert collect_tuples(keyed.read(), "name", "value") == [
        ("a", MERGE_FACTOR - 1),
        ("old", 0),
    ]
    assert len({file.split("/")[-3] for file in keyed.read().inputFiles()}) == 3


def test_csv_round_trip_preserves_all_values(spark, tmp_path, awkward_payments):
    files.write_csv(awkward_payments, str(tmp_path / "csv"))
    reloaded_df = files.read_csv(spark, str(tmp_path / "csv"), schemas.PAYMENTS)
    assert_same_rows(reloaded_df.toArrow(), awkward_payments.toArrow())


def test_read_dataset_infers_format_from_file_extension(spark, tmp_path):
    (tmp_path / "cards.txt").write_text("id,amount,device\n1,2.5, NA \n2,,\n")
    cards_df = files.read_dataset(spark, str(tmp_path / "cards.txt"))
    cards_df.write.parquet(str(tmp_path / "cards.parquet"))
    for df in (cards_df, files.read_dataset(spark, str(tmp_path / "cards.parquet"))):
        assert collect_tuples(df, "id", "amount", "device") == [
            (1, 2.5, " NA "),
            (2, None, None),
        ]
    with pytest.raises(FileNotFoundError):
        files.read_dataset(spark, str(tmp_path / "absent.csv"))


def test_hourly_partitions_are_sorted_and_pruned(spark, tmp_path):
    path = tmp_path / "chunks"
    payments_df = make_payments_df(
        spark, [make_payment(f"user{i % 3}", NOON - 7 * i * MINUTE) for i in range(40)]
    )
    table = hourly_chunks.payments_table(spark, str(path))
    table.load(payments_df)
    assert_same_rows(table.read().toArrow(), payments_df.toArrow())

    partition_dirs = sorted(path.glob("*/chunk=*"))
    assert len(partition_dirs) == 6
    for partition_dir in partition_dirs:
        partition_rows = [
            row
            for file in sorted(partition_dir.glob("*.parquet"))
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert partition_rows == sorted(
            partition_rows, key=lambda row: (row["user_id"], NOON - row["event_ts"])
        )

    # Corrupt an old partition to verify that partition pruning skips it when reading the last hour.
    for file in partition_dirs[0].glob("*.parquet"):
        file.write_bytes(b"spoiled")
    recent_df = hourly_chunks.read_trailing_window(
        table, NOON, 63 * MINUTE, user_id="user0"
    )
    assert collect_tuples(recent_df, "event_ts") == [
        (NOON - minutes * MINUTE,) for minutes in (63, 42, 21, 0)
    ]


def test_materialize_writes_to_checkpoint_directory(spark, tmp_path):
    conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with session_conf(spark, conf):
        materialized_df = workspace.materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_scratch_scope_deletes_only_files_created_within_it(spark):
    outer_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope():
        scoped_files = workspace.materialize(outer_df).inputFiles()
    assert scoped_files and not any(
        storage.exists(spark, file) for file in scoped_files
    )
    assert outer_df.count() == 3
