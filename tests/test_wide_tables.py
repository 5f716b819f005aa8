import json

import numpy as np
import pytest

from tests.support import collect_dicts, session_conf, collect_tuples
from txnrisk.jobs.cards import prepare_dataset, read_card_files, with_completeness
from txnrisk.models.card_features import (
    CARD_FEATURES,
    CardPreprocessor,
    build_feature_matrix,
)
from txnrisk.operators.encoding import Encoder
from txnrisk.operators.wide import WideTable
from txnrisk.sources.tables import create_local_dataframe

NAN = float("nan")


@pytest.fixture(scope="module")
def wide(spark):
    main_df = spark.range(100).selectExpr(
        "id AS transaction_id",
        "bigint(id % 4 = 0) AS is_fraud",
        "id * 3600 AS transaction_dt",
        "double(id - 1) AS transaction_amt",
        "id % 2 * 40000 AS card1",
        "if(id < 10, 0.1D, double('nan')) AS card2",
        "if(id < 9, double(id % 4 = 0), NULL) AS card3",
        "16777217D + id % 2 AS addr1",
        "if(id < 50, '', NULL) AS card4",
        "-3 * double(id % 4 = 0) AS v12",
        "bigint(NULL) AS v13",
    )
    extra_df = spark.range(80, 300).selectExpr(
        "id AS transaction_id", "'Sony' AS device_info", "id * id AS id_01"
    )
    return WideTable(main_df, extra_df)


def test_saved_encoder_transforms_new_data(spark, tmp_path, any_size):
    schema = "transaction_id int, card double, kind string, place string"
    rows = [
        (0.0, "b", "é"),
        (-0.0, None, "Z"),
        (2.0, "unknown", "Z"),
        (NAN, "", "a"),
        (None, "z", "a"),
    ] * 8
    train_df = create_local_dataframe(
        spark, [(i, *row) for i, row in enumerate(rows)], schema
    )
    Encoder.fit(train_df, ["card"], {"kind": "unknown", "place": "XX"}).save(
        str(tmp_path / "encoder")
    )
    new_df = train_df.where("transaction_id < 5").union(
        create_local_dataframe(spark, [(5, 9.0, "new", None)], schema)
    )
    encoded_df = Encoder.load(spark, str(tmp_path / "encoder")).transform(new_df)
    _, frequencies, kind_codes, place_codes = zip(
        *collect_tuples(
            encoded_df, "transaction_id", "card_freq", "kind_enc", "place_enc"
        ),
        strict=True,
    )
    assert frequencies == pytest.approx((2 / 3, 2 / 3, 1 / 3, None, None, None))
    assert (kind_codes, place_codes) == ((1, 2, 2, 0, 3, 2), (2, 0, 0, 1, 1, 3))


def test_prepare_dataset_skips_features_of_dropped_columns(spark, tmp_path, wide):
    prepared_df = prepare_dataset(wide, str(tmp_path))
    dropped_columns = json.loads(
        (tmp_path / "preparation" / "dropped_columns.json").read_text()
    )
    assert dropped_columns == {"sparse": ["card3", "v13"], "leaking": ["v12"]}
    features = json.loads((tmp_path / "features.json").read_text())["features"]
    assert features == [
        *("transaction_amt", "log_amount", "card1_freq", "card2_freq", "uid_freq"),
        *(
            "hour",
            "day_of_week",
            "is_weekend",
            "is_night",
            "card4_enc",
            "addr1",
            "device_brand_freq",
        ),
    ]
    assert collect_tuples(prepared_df.select("uid").distinct(), "uid") == [
        ("0_16777217.0",),
        ("40000_16777218.0",),
    ]

    matrix_df = build_feature_matrix(prepared_df)
    assert matrix_df.schema["features"].metadata["feature_names"] == features
    first_row, *_ = collect_dicts(matrix_df, "transaction_id")
    assert first_row["features"] == pytest.approx(
        [-1, 0, 0.5, 1, 0.5, 0, 0, 0, 1, 0, 16777216, 0.8]
    )
    reloaded_df = (
        CardPreprocessor.load(spark, str(tmp_path / "preparation"))
        .transform(wide)
        .joined()
    )
    assert collect_dicts(
        build_feature_matrix(reloaded_df), "transaction_id"
    ) == collect_dicts(matrix_df, "transaction_id")


def test_identity_file_is_optional_and_transactions_file_is_required(spark, tmp_path):
    (tmp_path / "cards.csv").write_text(
        "transaction_id,is_fraud,transaction_amt\n1,0,2.5\n2,1,\n3,1,2.5\n"
    )
    existing_path = str(tmp_path / "cards.csv")
    missing_path = str(tmp_path / "identity.csv")
    transactions_only = read_card_files(spark, existing_path, missing_path)
    assert collect_tuples(
        with_completeness(transactions_only), "has_identity", "filled_cells"
    ) == [(False, 2), (False, 3), (False, 3)]
    assert prepare_dataset(transactions_only, str(tmp_path / "out")).columns == [
        *transactions_only.columns(),
        "log_amount",
    ]
    with pytest.raises(FileNotFoundError):
        read_card_files(spark, missing_path, existing_path)


def test_card_model_has_126_unique_features():
    assert len(set(CARD_FEATURES)) == len(CARD_FEATURES) == 126


def test_wide_join_partition_count_scales_with_cell_count(spark):
    column_exprs = (f"id + {i} AS v{i}" for i in range(98))
    main_df = spark.range(600, numPartitions=1).selectExpr(
        "nullif(id DIV 2, 7) AS transaction_id", *column_exprs
    )
    extra_df = spark.range(200, 400).selectExpr(
        "id AS transaction_id", "string(id) AS device_info"
    )
    min_partitions = 3 * spark.sparkContext.defaultParallelism
    with session_conf(
        spark, {"spark.txnrisk.maxTaskCells": str(600 * 100 // min_partitions)}
    ):
        joined_df = WideTable(main_df, extra_df).joined()
    assert joined_df.rdd.getNumPartitions() >= min_partitions
    assert collect_dicts(joined_df, "v0") == collect_dicts(
        main_df.join(extra_df, "transaction_id", "left"), "v0"
    )
