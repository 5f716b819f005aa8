"""Preprocessing and feature engineering for the model trained on the wide card table.

Each step skips features whose source column is missing or was dropped.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, log1p

from txnrisk.functions.features import (
    card_address_id,
    device_brand,
    feature_vector,
    relative_time_features,
)
from txnrisk.operators.encoding import Encoder
from txnrisk.operators.profiling import screen_columns
from txnrisk.operators.wide import WideTable
from txnrisk.sources.files import read_report, write_report

KEY_COLUMN = "transaction_id"
CARD_COLUMNS = ("card1", "card2", "card3", "card5")
CATEGORY_COLUMNS = ("card4", "card6", "product_cd", "p_emaildomain", "r_emaildomain")
UNKNOWN_CATEGORY = "unknown"


def _expand_column_ranges(prefix: str, *spans: int | tuple[int, int]) -> list[str]:
    """Expand single numbers and inclusive ranges into prefixed column names."""
    ranges = ((span, span) if isinstance(span, int) else span for span in spans)
    return [
        f"{prefix}{number}"
        for first, last in ranges
        for number in range(first, last + 1)
    ]


# Model features in input order: derived features, then the selected count, time delta and anonymized columns.
CARD_FEATURES = (
    *("transaction_amt", "log_amount"),
    *(f"{name}_freq" for name in (*CARD_COLUMNS, "uid")),
    *("hour", "day_of_week", "is_weekend", "is_night"),
    *(f"{name}_enc" for name in CATEGORY_COLUMNS),
    *("addr1", "addr2", "dist1", "dist2"),
    *_expand_column_ranges("c", 1, 2, (4, 6), 13, 14),
    "device_brand_freq",
    *_expand_column_ranges("d", (1, 4), 10, 15),
    *_expand_column_ranges(
        "v",
        (12, 20),
        (29, 38),
        (44, 62),
        (69, 83),
        87,
        90,
        91,
        (94, 97),
        99,
        100,
        (126, 128),
        130,
        131,
    ),
    *_expand_column_ranges(
        "v", 258, 279, 280, 282, 283, 285, (287, 289), 294, (306, 318), 320, 321
    ),
)

_SOURCE_COLUMNS = (
    "transaction_amt",
    "transaction_dt",
    "addr1",
    "device_info",
    *CARD_COLUMNS,
    *CATEGORY_COLUMNS,
)


def select_source_columns(
    wide_table: WideTable, features: Sequence[str] = CARD_FEATURES
) -> WideTable:
    """Select the label and the source columns of the model's features."""
    return wide_table.only({"is_fraud", *_SOURCE_COLUMNS, *features})


def with_row_features(df: DataFrame) -> DataFrame:
    """Add the features that are computed from a single row."""
    available_columns = set(df.columns)
    derived_columns: dict[str, Column] = {}
    if "transaction_amt" in available_columns:
        derived_columns["log_amount"] = log1p("transaction_amt").cast("float")
    if {"card1", "addr1"} <= available_columns:
        derived_columns["uid"] = card_address_id(col("card1"), col("addr1"))
    if "transaction_dt" in available_columns:
        derived_columns |= relative_time_features(col("transaction_dt"))
    if "device_info" in available_columns:
        derived_columns["device_brand"] = device_brand(col("device_info"))
    return df.withColumns(derived_columns)


def fit_encoder(df: DataFrame) -> Encoder:
    """Fit frequency encodings for the identifier columns and sorted vocabularies for the categorical columns."""
    available_columns = set(df.columns)
    frequency_columns = [
        name
        for name in (*CARD_COLUMNS, "uid", "device_brand")
        if name in available_columns
    ]
    encoder = Encoder.fit(
        df,
        frequency_columns,
        {
            name: UNKNOWN_CATEGORY
            for name in CATEGORY_COLUMNS
            if name in available_columns
        },
    )
    return replace(encoder, absent_code=-1)


@dataclass(frozen=True)
class CardPreprocessor:
    """Preprocessing state fitted on a wide table, used to transform that table or new data into model inputs."""

    sparse: Sequence[str]
    leaking: Sequence[str]
    encoder: Encoder

    @classmethod
    def fit(cls, wide_table: WideTable) -> Self:
        """Identify the sparse and target-leaking columns to drop, and fit the encoder on the rest."""
        screening_results = (
            screen_columns(wide_table)
            .where(~col("column_name").isin(KEY_COLUMN, "is_fraud"))
            .collect()
        )
        sparse_columns = sorted(
            row["column_name"] for row in screening_results if row["sparse"]
        )
        leaking_columns = sorted(
            row["column_name"]
            for row in screening_results
            if row["leaking"] and not row["sparse"]
        )
        source_df = (
            wide_table.only(_SOURCE_COLUMNS)
            .without([*sparse_columns, *leaking_columns])
            .joined()
        )
        return cls(
            sparse_columns, leaking_columns, fit_encoder(with_row_features(source_df))
        )

    def transform(self, wide_table: WideTable) -> WideTable:
        """Drop the sparse and target-leaking columns and add the derived features."""
        pruned_table = wide_table.without([*self.sparse, *self.leaking])
        return pruned_table.derive(
            _SOURCE_COLUMNS, lambda df: self.encoder.transform(with_row_features(df))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the dropped column names and the encoder to a new directory."""
        write_report(
            spark,
            f"{path}/dropped_columns.json",
            {"sparse": self.sparse, "leaking": self.leaking},
        )
        self.encoder.save(f"{path}/encoder")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved preprocessor."""
        return cls(
            **read_report(spark, f"{path}/dropped_columns.json"),
            encoder=Encoder.load(spark, f"{path}/encoder"),
        )


def get_available_features(preprocessed_df: DataFrame) -> list[str]:
    """Return the model features present in a preprocessed DataFrame, in input order."""
    available_columns = set(preprocessed_df.columns)
    return [name for name in CARD_FEATURES if name in available_columns]


def build_feature_matrix(preprocessed_df: DataFrame) -> DataFrame:
    """Return the key, the label and a null-free ``features`` vector whose metadata lists the feature names in order."""
    feature_names = get_available_features(preprocessed_df)
    features = feature_vector(feature_names).alias(
        "features", metadata={"feature_names": feature_names}
    )
    return preprocessed_df.select(
        col(KEY_COLUMN).cast("bigint"), col("is_fraud").cast("int"), features
    )
