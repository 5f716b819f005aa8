"""Deterministic samples, folds and splits. Randomness comes from key hashes, so row order and retries have no effect."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    lit,
    shiftright,
    try_divide,
    when,
)

from txnrisk.functions.numbers import seeded_hash, hash_to_unit_interval
from txnrisk.operators.running import with_row_number
from txnrisk.sources.workspace import materialize

SEED = 42
NUM_FOLDS = 5
CANARY_SHARE = 0.1
TRAINING_TIME_SHARE = Fraction(4, 5)

# Splits the hash space into 2 ** 12 equal-width buckets, only one of which is searched for a sample's cutoff row.
_RANGE_SHIFT = 52


def fraud_label() -> Column:
    """Return 1 where ``is_fraud`` is 1 and 0 otherwise, including for null labels."""
    return when(col("is_fraud") == 1, 1).otherwise(0)


def compute_class_balance(df: DataFrame) -> DataFrame:
    """Return one row with both class counts, the fraud rate, and the positive class weight that balances them."""
    fraud_count = count_if(fraud_label() == 1)
    legit_count = count_if(fraud_label() == 0)
    return df.agg(
        fraud_count.alias("fraud_count"),
        legit_count.alias("legit_count"),
        try_divide(fraud_count, count("*")).alias("fraud_rate"),
        coalesce(try_divide(legit_count, fraud_count), lit(1.0)).alias("pos_weight"),
    )


def with_class_rank(df: DataFrame, keys: Sequence[str], seed: int = SEED) -> DataFrame:
    """Add ``class_rank``, the row's 1-based rank in a random ordering of its ``is_fraud`` class."""
    hashed_df = df.withColumn("_draw", seeded_hash(seed, "shuffle", *keys))
    return with_row_number(
        hashed_df, ["is_fraud"], ["_draw", *keys], "class_rank"
    ).drop("_draw")


def with_folds(
    df: DataFrame, keys: Sequence[str], num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``class_rank`` and a 1-based stratified ``fold``. Within a class, fold sizes differ by at most one."""
    return with_class_rank(df, keys, seed).withColumn(
        "fold", ((col("class_rank") - 1) % num_folds + 1).cast("int")
    )


def in_stratified_sample(
    df: DataFrame, key: str, sample_size: int, seed: int = SEED
) -> Column:
    """Return a predicate selecting exactly ``sample_size`` random rows (all, if fewer), preserving the fraud rate.

    Each class contributes the rows with the smallest hashes. A histogram of the hashes locates the bucket that
    contains the cutoff row, and only that bucket is ranked, so the full table is never shuffled.
    """
    label = fraud_label()
    row_hash = seeded_hash(seed, "sample", key)
    hashed_df = df.select(
        label.alias("label"),
        shiftright(row_hash, _RANGE_SHIFT).alias("range"),
        row_hash.alias("draw"),
        key,
    )
    histogram = (
        hashed_df.groupBy("label", "range")
        .count()
        .toArrow()
        .to_pandas()
        .sort_values("range")
    )
    row_count = int(histogram["count"].sum())
    if sample_size >= row_count:
        return lit(True)
    fraud_quota = (
        sample_size
        * int(histogram.loc[histogram["label"] == 1, "count"].sum())
        // row_count
    )

    in_sample = lit(False)
    for label_value, quota in ((1, fraud_quota), (0, sample_size - fraud_quota)):
        if quota > 0:
            bucket_counts = histogram[histogram["label"] == label_value].set_index(
                "range"
            )["count"]
            cutoff_bucket = int((bucket_counts.cumsum() >= quota).idxmax())
            cutoff_rank = quota - int(
                bucket_counts[bucket_counts.index < cutoff_bucket].sum()
            )
            bucket_df = materialize(
                hashed_df.where(
                    (col("label") == label_value) & (col("range") == cutoff_bucket)
                )
            )
            cutoff_row = (
                with_row_number(bucket_df, ["label"], ["draw", key], "place")
                .where(col("place") == cutoff_rank)
                .first()
            )
            in_sample |= (label == label_value) & (
                (row_hash < cutoff_row["draw"])
                | ((row_hash == cutoff_row["draw"]) & (col(key) <= cutoff_row[key]))
            )
    return in_sample


def is_time_holdout(
    df: DataFrame,
    time_column: str = "transaction_dt",
    train_fraction: Fraction = TRAINING_TIME_SHARE,
) -> Column:
    """Return a predicate for the holdout set: rows after the first ``train_fraction`` of the table's time range."""
    min_time, max_time = (
        bound or 0 for bound in df.agg(F.min(time_column), F.max(time_column)).first()
    )
    return col(time_column) > min_time + int((max_time - min_time) * train_fraction)


def with_backend(requests: DataFrame, canary_share: float = CANARY_SHARE) -> DataFrame:
    """Add the client's ``split_key`` and a canary or stable ``backend`` determined only by that key."""
    split_key = concat("remote_addr", col("remote_port").cast("string"))
    is_canary = (
        hash_to_unit_interval(seeded_hash(SEED, "canary", split_key)) < canary_share
    )
    return requests.withColumns(
        {
            "split_key": split_key,
            "backend": when(is_canary, "canary").otherwise("stable"),
        }
    )


def get_latest_payments(payments: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` payments, breaking ties by ID. Each task emits at most ``limit`` rows."""
    return payments.orderBy(desc("event_ts"), "transaction_id").limit(limit)
