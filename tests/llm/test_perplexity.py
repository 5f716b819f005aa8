import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_tuples
from txnrisk.llm.kneser_ney import ALPHABET_SIZE, FALLBACK_DISCOUNTS, train
from txnrisk.llm.perplexity import classify, filter_by_perplexity, score
from txnrisk.llm.queries import train_trusted_model
from txnrisk.sources.tables import read_table

TRUSTED_TEXTS = (
    [generate_text(seed, 40) for seed in range(6)]
    + EDGE_CASE_TEXTS
    + ["one", "the quick brown fox jumps over the lazy dog"]
)


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney, following the recursive definition."""

    def __init__(self, texts, order):
        self.order = order
        raw_counts = Counter(ngram for text in texts for ngram in self.grams(text))
        suffixes = {
            ngram[start:] for ngram in raw_counts for start in range(len(ngram) - 1)
        }
        counts = raw_counts + Counter(ngram[1:] for ngram in suffixes)
        self.followers = defaultdict(dict)
        self.discounts = {}
        for ngram, count in counts.items():
            self.followers[ngram[:-1]][ngram[-1]] = count
        for length in range(1, order + 1):
            n1, n2, n3, n4 = (
                sum(len(g) == length and c == frequency for g, c in counts.items())
                for frequency in (1, 2, 3, 4)
            )
            y = n1 / max(n1 + 2 * n2, 1)
            estimated_discounts = (
                (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
                if n1 * n2 * n3 * n4
                else (0,)
            )
            self.discounts[length] = (
                estimated_discounts
                if min(estimated_discounts) > 0
                else FALLBACK_DISCOUNTS
            )

    def grams(self, text):
        symbols = ("begin", *(text or "").encode(), "end")
        return [
            symbols[max(0, end - self.order) : end]
            for end in range(2, len(symbols) + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / ALPHABET_SIZE
        next_symbol_counts = self.followers.get(ngram[:-1])
        lower_order_prob = self.probability(ngram[1:])
        if not next_symbol_counts:
            return lower_order_prob
        discount_by_symbol = {
            symbol: self.discounts[len(ngram)][min(count, 3) - 1]
            for symbol, count in next_symbol_counts.items()
        }
        discounted_count = next_symbol_counts.get(
            ngram[-1], 0
        ) - discount_by_symbol.get(ngram[-1], 0)
        return (
            discounted_count + sum(discount_by_symbol.values()) * lower_order_prob
        ) / sum(next_symbol_counts.values())

    def log_probability(self, text):
        return sum(
            count * math.log(self.probability(ngram))
            for ngram, count in Counter(self.grams(text)).items()
        )


@pytest.fixture(scope="module")
def model(spark):
    return train(make_documents_df(spark, TRUSTED_TEXTS))


@pytest.mark.parametrize("order", [1, 5, 7])
def test_scores_match_reference_model(spark, order):
    reference = ReferenceKneserNeyModel(TRUSTED_TEXTS, order)
    texts = [
        *EDGE_CASE_TEXTS,
        TRUSTED_TEXTS[0],
        generate_text(50, 60),
        generate_text(51, 200_000),
    ]
    context = tuple(b"taren ")[7 - order :]
    assert sum(
        reference.probability((*context, symbol)) for symbol in [*range(256), "end"]
    ) == pytest.approx(1)
    assert order == 1 or any(
        discounts != FALLBACK_DISCOUNTS for discounts in reference.discounts.values()
    )

    scores_df = score(
        make_documents_df(spark, texts),
        train(make_documents_df(spark, TRUSTED_TEXTS), order),
        block_bytes=99_999,
        shard_grams=400,
    )
    for row, text in zip(collect_dicts(scores_df, "doc_id"), texts, strict=True):
        assert row["n_symbols"] == len((text or "").encode()) + 1
        assert row["perplexity"] == pytest.approx(
            math.exp(-reference.log_probability(text) / row["n_symbols"]), 1e-5
        )


def test_threshold_is_per_language_and_ignores_duplicates(spark, model):
    texts = [generate_text(seed, 50) for seed in range(100, 109)] + [
        generate_text(seed, 50)[::-1] for seed in range(9)
    ]
    docs_df = make_documents_df(
        spark, [*texts, *[texts[0]] * 30], langs=["en"] * 9 + [None] * 9 + ["en"] * 30
    )
    classified_rows = collect_dicts(
        classify(docs_df, model, quantile=0.5, tolerance=1), "doc_id"
    )
    for language_rows in (classified_rows[:9], classified_rows[9:18]):
        assert {row["max_perplexity"] for row in language_rows} == {
            np.median([row["perplexity"] for row in language_rows])
        }
        assert sum(row["kept"] for row in language_rows) == 5


def test_filter_drops_junk_and_preserves_clean_rows_and_columns(spark, model):
    texts = [
        *(generate_text(seed, 50) for seed in range(200, 210)),
        "QZX### 0xFF WWW!! " * 9,
        *[generate_text(1, 50)] * 3,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[*range(11), 11, 11, None])
    )
    filtered_df = filter_by_perplexity(docs_df, model)
    assert (filtered_df.columns, collect_tuples(filtered_df, "doc_id")) == (
        docs_df.columns,
        [(doc_id,) for doc_id in [None, *range(10), 11, 11]],
    )


def test_rows_with_null_or_duplicate_ids_are_filtered_independently(
    spark, model, any_size
):
    clean_texts, junk_text = [
        generate_text(seed, 50) for seed in range(200, 212)
    ], "QZX### 0xFF WWW!! " * 9
    docs_df = make_documents_df(
        spark,
        [*clean_texts, junk_text, junk_text],
        ids=[None, *range(11), None, 3],
        langs=[None] * 14,
    )
    assert sorted(
        row["text"] for row in collect_dicts(filter_by_perplexity(docs_df, model))
    ) == sorted(clean_texts)


def test_handles_empty_input(spark, model):
    assert classify(make_documents_df(spark, []), model).count() == 0
    scores = collect_dicts(
        score(
            make_documents_df(spark, ["some text", None]),
            train(make_documents_df(spark, [])),
        )
    )
    assert [row["perplexity"] for row in scores] == pytest.approx([ALPHABET_SIZE] * 2)


def test_predicts_held_out_labels(spark, data_dir):
    docs_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    classified_df = classify(
        docs_df, train_trusted_model(docs_df, labels_df.where("doc_id % 2 = 0"))
    )
    held_out_df = classified_df.join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    ).selectExpr("quality", "int(kept) AS kept")
    keep_rate_by_quality = dict(held_out_df.groupBy("quality").avg("kept").collect())
    assert keep_rate_by_quality[1] >= 0.98
    assert keep_rate_by_quality[0] <= 0.4
