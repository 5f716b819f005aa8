"""Tests that wide CSV data is read and joined in chunks of bounded size."""

from tests.support import collect_dicts, session_conf, collect_tuples
from txnrisk.jobs.cards import with_completeness
from txnrisk.operators.wide import WideTable
from txnrisk.sources import files


def test_single_task_splits_output_files_and_preserves_embedded_newlines(
    spark, tmp_path
):
    df = spark.range(100, numPartitions=1).selectExpr(
        "id", "concat('a', char(10), id) AS note"
    )
    with session_conf(spark, {"spark.txnrisk.maxTaskCells": "40"}):
        files.write_csv(df, str(tmp_path / "notes"))
    assert len(list((tmp_path / "notes").glob("*.csv"))) == 5
    assert collect_dicts(
        files.read_dataset(spark, str(tmp_path / "notes")), "id"
    ) == collect_dicts(df, "id")


def test_identity_row_with_only_join_key_adds_no_filled_cells(spark):
    main_df = spark.range(3).selectExpr(
        "id AS transaction_id", "nullif(id, 1) AS card1"
    )
    result_df = with_completeness(
        WideTable(main_df, spark.range(1, 9).toDF("transaction_id"))
    )
    expected = [(0, False, 2), (1, True, 1), (2, True, 2)]
    assert (
        collect_tuples(result_df, "transaction_id", "has_identity", "filled_cells")
        == expected
    )
