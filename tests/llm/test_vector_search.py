import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import collect_tuples
from txnrisk.llm import vector_search
from txnrisk.llm.vector_search import top_k
from txnrisk.sources.tables import create_local_dataframe

RESULT_COLUMNS = "query_id", "rank", "vec_id", "score"


def make_vectors_df(spark, rows, element_type="bigint"):
    return create_local_dataframe(
        spark, list(rows), f"vec_id bigint, vector array<{element_type}>"
    )


def brute_force_top_k(queries, rows, k, exclude_own_id):
    results = []
    for query_id, query in queries:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in rows
            if not (exclude_own_id and vec_id == query_id)
        ]
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidates
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return results


@pytest.mark.parametrize("cell_bits", [2, 6])
def test_integer_vectors_with_ties_and_duplicates_match_brute_force(spark, cell_bits):
    matrix = np.random.default_rng(0).integers(-9, 10, (300, 5))
    matrix[::3], matrix[10] = matrix[0], 0
    rows = list(enumerate(matrix.tolist()))
    result_df = top_k(
        make_vectors_df(spark, rows[::10]),
        make_vectors_df(spark, rows),
        7,
        True,
        cell_bits,
        stripe_vectors=80,
    )
    assert collect_tuples(result_df, *RESULT_COLUMNS) == brute_force_top_k(
        rows[::10], rows, 7, True
    )


def test_float_vectors_match_brute_force_with_few_exact_scores(
    spark, as_if_large, monkeypatch
):
    scored_pair_counts = []
    original_exact_scores = vector_search._exact_scores

    def spy_exact_scores(pairs, *args):
        scored_pair_counts.append(pairs.count())
        return original_exact_scores(pairs, *args)

    monkeypatch.setattr(vector_search, "_exact_scores", spy_exact_scores)
    rows = list(enumerate(np.random.default_rng(1).normal(size=(5000, 16)).tolist()))
    result_df = top_k(
        make_vectors_df(spark, rows[:10], "double"),
        make_vectors_df(spark, rows, "double"),
        5,
    )
    np.testing.assert_allclose(
        collect_tuples(result_df, *RESULT_COLUMNS),
        brute_force_top_k(rows[:10], rows, 5, False),
        rtol=1e-12,
    )
    assert sum(scored_pair_counts) < 0.01 * 10 * len(rows)


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [3.0]), (3, []), (4, [-1.0, 0.0, 5.0])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [np.nan]),
        (8, [np.inf]),
        (9, [1e200]),
        (None, [1.0]),
        (2, [0.5]),
    ]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, [*valid_rows, valid_rows[0], *invalid_rows], "double")
    )
    assert collect_tuples(
        top_k(vectors_df, vectors_df, 20, exclude_own_id=True), *RESULT_COLUMNS
    ) == brute_force_top_k(valid_rows, valid_rows, 20, True)


def test_handles_empty_input(spark):
    non_empty_df = make_vectors_df(spark, [(1, [1, 2])])
    empty_df = make_vectors_df(spark, [])
    assert (
        top_k(non_empty_df, empty_df, 3).count()
        == top_k(empty_df, non_empty_df, 3).count()
        == 0
    )
