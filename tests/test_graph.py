import json
import random

from pyspark.sql.functions import col

from tests.support import parse_utc, collect_dicts, collect_tuples
from txnrisk.jobs.cards import write_graph_features
from txnrisk.operators.link_history import compute_point_in_time_degrees
from txnrisk.operators.sampling import is_time_holdout
from txnrisk.plans.graph import graph_features_sampled
from txnrisk.sources.tables import create_local_dataframe


def make_transactions_df(spark, rows):
    """Build transactions with sequential IDs from ``(card, device, is_fraud)`` tuples."""
    schema = "transaction_id bigint, card1 bigint, device_info string, is_fraud bigint"
    df = create_local_dataframe(
        spark, [(i, *row) for i, row in enumerate(rows)], schema
    )
    return df.withColumn("transaction_amt", col("transaction_id") * 1.0)


def test_graph_features_are_joined_for_each_non_null_node(spark, tmp_path):
    fraud_ring = [(card, "ring", int(card != 2)) for card in range(4)]
    df = make_transactions_df(
        spark,
        [
            *fraud_ring,
            (0, "", 0),
            (None, "ring", 1),
            (0, None, 0),
            (9, None, 1),
            (None, "lone", 1),
        ],
    )
    actual = [
        tuple(row.values())[1:]
        for row in collect_dicts(
            write_graph_features(df, str(tmp_path)), "transaction_id"
        )
    ]
    assert actual[:2] == [(4, 2, 0.75, 1, 0), (4, 1, 0.75, 1, 0)]
    assert actual[4:] == [
        (1, 2, 0, 0, 0),
        (4, 0, 0.75, 1, 0),
        (0, 2, 0, 0, 0),
        (0, 0, 0, 0, 0),
        (0, 0, 0, 0, 0),
    ]
    report = json.loads((tmp_path / "report.json").read_text())
    assert report["graph"] == {
        "linked_count": 5,
        "card_nodes": 4,
        "device_nodes": 2,
        "edge_count": 5,
    }
    assert report["features"]["card_degree"] == {"mean": 1.0, "max": 2}


def test_time_holdout_excludes_row_at_cutoff(spark):
    df = spark.range(-5, 6).toDF("transaction_dt")
    assert collect_tuples(df.where(is_time_holdout(df)), "transaction_dt") == [
        (4,),
        (5,),
    ]


def test_point_in_time_degrees_use_only_earlier_payments_and_latest_labels(
    spark, any_size
):
    rows = [
        ("ana", "", "10:00", 0),
        ("ana", "", "10:00", 1),
        ("bo", "", "11:00", None),
        ("ana", "", "12:00", 0),
    ]
    rows += [
        ("ana", None, "13:00", 1),
        *((f"user{i}", "", f"14:{i:02d}", 0) for i in range(30)),
    ]
    indexed_rows = [
        (key, user, device, parse_utc(time), label)
        for key, (user, device, time, label) in enumerate(rows)
    ]
    payments_df = create_local_dataframe(
        spark,
        indexed_rows,
        "id int, payer string, terminal string, paid_at timestamp, bad int",
    )
    degrees_df = compute_point_in_time_degrees(
        payments_df,
        user="payer",
        device="terminal",
        key="id",
        time="paid_at",
        label="bad",
    )
    expected = [
        (0, 0, 0, 0.0),
        (1, 0, 0, 0.0),
        (2, 1, 0, 1.0),
        (3, 2, 1, 0.5),
        (4, 0, 1, 0.0),
    ]
    expected += [(5 + i, 2 + i, 0, 0.0) for i in range(30)]
    assert (
        collect_tuples(
            degrees_df, "id", "device_degree", "user_degree", "device_fraud_rate"
        )
        == expected
    )
