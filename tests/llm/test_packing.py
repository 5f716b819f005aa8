import math
import random
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts
from txnrisk.llm.cutting_stock import plan_patterns, solve_relaxation
from txnrisk.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from txnrisk.sources.tables import create_local_dataframe


def count_packed_lengths(plan):
    totals = Counter()
    for pattern, n_sequences in plan.items():
        totals.update({length: copies * n_sequences for length, copies in pattern})
    return totals


@pytest.mark.parametrize("scale", [1, 10**9])
def test_plan_packs_all_pieces_and_is_near_lower_bound(scale):
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 20_000).astype(int) % 1024 + 1
    histogram = {
        length: count * scale for length, count in Counter(lengths.tolist()).items()
    }
    plan = plan_patterns(histogram, 1024)
    assert count_packed_lengths(plan) == histogram
    assert all(
        sum(length * copies for length, copies in pattern) <= 1024 for pattern in plan
    )
    assert plan.total() <= 1.003 * math.ceil(scale * int(lengths.sum()) / 1024)


def test_linear_program_beats_best_fit_decreasing():
    # Classic worst case: best-fit decreasing needs 1,100 sequences, while the optimum is 900.
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert count_packed_lengths(solve_relaxation(histogram, 100)) == pytest.approx(
        histogram
    )
    assert plan_patterns(histogram, 100).total() <= 920


def test_plan_preserves_piece_counts_for_small_histograms():
    rng = random.Random(0)
    for capacity in range(1, 30):
        histogram = Counter(rng.choices(range(1, capacity + 1), k=rng.randrange(40)))
        assert count_packed_lengths(plan_patterns(histogram, capacity)) == histogram


def test_packed_sequences_preserve_all_document_tokens(
    spark, byte_bpe, plain_tokenizer, any_size
):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        generate_text(0, 20_000),
        *(generate_text(seed, seed % 40) for seed in range(150)),
    ]
    packed_df = pack_pieces(
        with_conflicting_columns(
            tokenize_into_pieces(make_documents_df(spark, texts), byte_bpe, 2, 64)
        ),
        64,
    )
    pieces = collect_dicts(packed_df, "doc_id", "piece")
    for text, (_, group) in zip(
        texts, groupby(pieces, lambda piece: piece["doc_id"]), strict=True
    ):
        doc_pieces = list(group)
        ids = np.frombuffer(
            b"".join(piece["ids"] for piece in doc_pieces), "<u4"
        ).tolist()
        assert ids == [
            *plain_tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]
        assert [piece["length"] for piece in doc_pieces[1:]] == [64] * (
            (len(ids) - 1) // 64
        )
        assert [piece["start"] for piece in doc_pieces] == [
            0,
            *accumulate(piece["length"] for piece in doc_pieces[:-1]),
        ]

    sequences = collect_dicts(assemble_sequences(packed_df), "sequence_id")
    assert [sequence["sequence_id"] for sequence in sequences] == list(
        range(len(sequences))
    )
    assert max(len(sequence["ids"]) for sequence in sequences) == 4 * 64
    assert len({(piece["sequence_id"], piece["offset"]) for piece in pieces}) == len(
        pieces
    )
    for piece in pieces:
        assert sequences[piece["sequence_id"]]["ids"][4 * piece["offset"] :].startswith(
            piece["ids"]
        )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, byte_bpe):
    docs_df = make_documents_df(spark, ["a"] * 4, ids=[1, 1, None, None])
    assert sorted(
        row["offset"]
        for row in collect_dicts(
            pack_pieces(tokenize_into_pieces(docs_df, byte_bpe, 2, 8), 8)
        )
    ) == [0, 2, 4, 6]
    assert pack_pieces(tokenize_into_pieces(docs_df.limit(0), byte_bpe, 2)).count() == 0


def test_rejects_pieces_with_oversized_or_null_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            create_local_dataframe(
                spark,
                [(1, 0, 9), (2, 0, None)],
                "doc_id bigint, piece int, length bigint",
            ),
            8,
        )
