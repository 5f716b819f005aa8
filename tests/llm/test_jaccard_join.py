import random
from itertools import combinations

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    split_ascii_words,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_tuples
from txnrisk.llm import jaccard_join
from txnrisk.llm.jaccard_join import (
    drop_near_duplicates,
    similar_groups,
    find_similar_pairs,
)


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_corpus():
    """Build duplicates, similarity chains and overlapping windows with similarities above, below and at the threshold."""
    rng = random.Random(3)
    vocab = [f"w{i}" for i in range(400)]
    long_text = generate_text(0, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c",
        "A  b\nC",
        "a b c d",
        "É x",
        "é x",
        long_text,
        apply_random_edits(long_text, rng, 900),
    ]
    texts += [
        apply_random_edits(generate_text(seed, 70), rng, rng.randrange(5))
        for seed in range(4)
        for _ in range(25)
    ]
    texts += [
        " ".join(vocab[start : start + rng.randint(20, 30)])
        for start in rng.choices(range(150), k=120)
    ]
    texts += [" ".join(vocab[300:end]) for end in (307, 308)]
    texts += [
        f"{generate_text(9, 40)} {generate_text(seed, rng.randrange(14))}"
        for seed in range(30)
    ]
    rng.shuffle(texts)
    return texts


def brute_force_similar_pairs(texts, threshold_percent=75, shingle_size=5):
    tokenized = [[word.lower() for word in split_ascii_words(text)] for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in tokenized
    ]
    overlaps = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(range(len(shingle_sets)), 2)
    }
    similar_pairs = {
        (a, b): n
        for (a, b), n in overlaps.items()
        if n
        and 100 * n
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    }
    return shingle_sets, similar_pairs


def test_groups_match_brute_force(spark, any_size):
    shingle_sets, similar_pairs = brute_force_similar_pairs(texts := make_corpus())
    component_ids = list(range(len(texts)))
    for pair in similar_pairs:
        low, high = sorted(component_ids[doc_id] for doc_id in pair)
        component_ids = [low if label == high else label for label in component_ids]
    expected = [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(component_ids)
    ]
    assert (
        collect_tuples(
            similar_groups(make_documents_df(spark, texts)),
            "doc_id",
            "n_shingles",
            "component_id",
        )
        == expected
    )


@pytest.mark.parametrize(("percent", "size"), [(75, 5), (40, 2)])
def test_pairs_match_brute_force(spark, percent, size):
    shingle_sets, similar_pairs = brute_force_similar_pairs(
        texts := make_corpus(), percent, size
    )
    class_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    members_df, pairs_df = find_similar_pairs(
        make_documents_df(spark, texts), percent, size
    )
    assert collect_tuples(members_df, "doc_id", "class_id") == list(
        enumerate(class_ids)
    )
    expected_class_pairs = [
        (a, b, n)
        for (a, b), n in similar_pairs.items()
        if (class_ids[a], class_ids[b]) == (a, b)
    ]
    assert collect_tuples(pairs_df, "left", "right", "overlap") == expected_class_pairs


def test_large_near_duplicate_group_needs_few_comparisons(spark, monkeypatch):
    comparison_counts = []
    original_links_among = jaccard_join._CorpusIndex.links_among

    def spy_links_among(self, candidates):
        comparison_counts.append(
            candidates.select("one.doc_id", "other.doc_id")
            .toDF("one", "other")
            .distinct()
            .count()
        )
        return original_links_among(self, candidates)

    monkeypatch.setattr(jaccard_join._CorpusIndex, "links_among", spy_links_among)
    texts = [
        apply_random_edits(generate_text(1, 150), random.Random(seed), 1)
        for seed in range(1500)
    ]
    assert collect_tuples(
        similar_groups(make_documents_df(spark, texts))
        .select("component_id")
        .distinct(),
        "component_id",
    ) == [(0,)]
    assert sum(comparison_counts) < 10 * len(texts)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    texts = [
        generate_text(1, 80),
        generate_text(1, 80),
        generate_text(1, 79),
        "a",
        "b",
        None,
        None,
        generate_text(2, 80),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[-3, -3, 7, 8, 8, 9, 10, None])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        (-3, texts[0]),
        (8, "b"),
        (9, None),
        (10, None),
    ]
