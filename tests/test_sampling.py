from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.support import make_payment, make_payments_df, collect_tuples
from txnrisk.operators import sampling
from txnrisk.sources.tables import create_local_dataframe


def make_features_df(spark, vectors):
    indexed_rows = list(enumerate(np.asarray(vectors, np.float32).tolist()))
    return create_local_dataframe(
        spark, indexed_rows, "id bigint, features array<float>"
    )


def brute_force_neighbours(vectors, k):
    points = np.asarray(vectors, np.float32).astype(float)
    for i, vector in enumerate(points):
        candidates = sorted(
            (np.linalg.norm(points[[j]] - vector, axis=1)[0], j)
            for j in range(len(points))
        )
        nearest = [(j, distance) for distance, j in candidates if j != i][:k]
        yield from ((i, rank, *neighbour) for rank, neighbour in enumerate(nearest, 1))


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.range(20_000).selectExpr(
        "id", "CASE WHEN id % 30 = 0 THEN 1 WHEN id % 7 > 0 THEN 0 END AS is_fraud"
    )


@pytest.mark.parametrize("size", [0, 29, 5000])
def test_stratified_sample_has_exact_size_and_fraud_rate(labelled, size):
    sample = collect_tuples(
        labelled.where(sampling.in_stratified_sample(labelled, "id", size)),
        "id",
        "is_fraud",
    )
    assert (len(sample), sum(label == 1 for _, label in sample)) == (
        size,
        size * 667 // 20_000,
    )


def test_stratified_sample_is_uniform_and_depends_only_on_seed(labelled):
    def sample_ids(df, seed):
        return [
            key
            for (key,) in collect_tuples(
                df.where(sampling.in_stratified_sample(df, "id", 4000, seed)), "id"
            )
        ]

    sample = sample_ids(labelled, 42)
    assert sample == sample_ids(labelled.repartition(3), 42) != sample_ids(labelled, 43)
    assert all(
        320 < count < 480 for count in Counter(key // 2000 for key in sample).values()
    )


def test_get_latest_payments_applies_limit_and_breaks_ties_by_id(spark):
    times = {
        "d": "11:00",
        "c": "12:00",
        "z": "12:01",
        "a": "11:59",
        "b": "12:00",
        "e": "12:00",
    }
    payments_df = make_payments_df(
        spark,
        [make_payment("ana", time, transaction_id=key) for key, time in times.items()],
    )
    assert collect_tuples(
        sampling.get_latest_payments(payments_df, 3), "transaction_id"
    ) == [("b",), ("c",), ("z",)]


def test_folds_are_shuffled(labelled):
    fraud_df = labelled.where("is_fraud = 1")
    folds = [
        [
            fold
            for _, fold in collect_tuples(
                sampling.with_folds(fraud_df, ["id"], 5, seed), "id", "fold"
            )
        ]
        for seed in (1, 2)
    ]
    assert max(Counter(np.diff(folds[0]) % 5).values()) < 0.3 * len(folds[0])
    assert np.mean(np.equal(*folds)) < 0.3
