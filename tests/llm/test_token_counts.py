import random
import sys

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts
from txnrisk.llm.byte_bpe import ByteBpe, resolve_tokenizer_path
from txnrisk.llm.token_counts import (
    SECTIONS_SCHEMA,
    TokenAttribution,
    count_tokens,
    concat_fields_with_sections,
    split_into_sections,
)
from txnrisk.sources.tables import create_local_dataframe


def collect_token_counts(df, counts_col):
    return [
        row["counts"]
        for row in collect_dicts(df.withColumn("counts", counts_col), "doc_id")
    ]


def test_per_word_encoding_matches_full_text_encoding(byte_bpe, plain_tokenizer):
    rng = random.Random(0)
    whitespace_chars = [
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    ]
    fragments = [
        *whitespace_chars,
        *" " * 12,
        *"\n\n\n.,;:!?'",
        "'s",
        "ll",
        "word",
        "X",
        "é",
        "à",
        "7",
        "漢",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)
    ] + [generate_text(0, 400_000), "a" * 9999]
    actual = [
        ids
        for _, chunk in byte_bpe.open().encode(pa.array(texts))
        for ids in chunk.to_pylist()
    ]
    assert actual == [
        encoding.ids
        for encoding in plain_tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_rejects_tokenizer_that_alters_text():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_file(resolve_tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("rule", TokenAttribution)
def test_counts_match_tokenizer_offsets(spark, byte_bpe, plain_tokenizer, rule):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 30)]
    sections_per_text = [
        [("any", rng.randint(-2, 50), rng.randint(0, 25)) for _ in range(30)]
        for _ in texts
    ]
    rows = list(zip(range(len(texts)), texts, sections_per_text, strict=True))
    df = create_local_dataframe(
        spark, rows, f"doc_id bigint, text string, sections {SECTIONS_SCHEMA}"
    )
    actual = collect_token_counts(
        df, count_tokens("text", col("sections"), byte_bpe, rule)
    )
    for (_, text, sections), counts in zip(rows, actual, strict=True):
        spans = plain_tokenizer.encode(text or "", add_special_tokens=False).offsets
        assert counts["n_tokens"] == len(spans)
        for (_, start, length), section in zip(
            sections, counts["sections"], strict=True
        ):
            in_section_masks = [
                [start <= position < start + length for position in range(*span)]
                for span in spans
            ]
            weights_by_rule = {
                TokenAttribution.FIRST: [mask[0] for mask in in_section_masks],
                TokenAttribution.LAST: [mask[-1] for mask in in_section_masks],
                TokenAttribution.SHARED: [
                    sum(mask) / len(mask) for mask in in_section_masks
                ],
            }
            assert section["n_tokens"] == pytest.approx(sum(weights_by_rule[rule]))
            assert section["n_crossing"] == sum(
                any(mask) and not all(mask) for mask in in_section_masks
            )


def test_section_counts_sum_to_total_when_sections_cover_text(spark, byte_bpe):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, generate_text(2, 400_000)])
    )
    for counts in collect_token_counts(
        docs_df, count_tokens("text", split_into_sections("text", "[ a]"), byte_bpe)
    ):
        assert (
            sum(section["n_tokens"] for section in counts["sections"])
            == counts["n_tokens"]
        )


def test_token_spanning_two_fields_follows_attribution_rule(spark, byte_bpe):
    df = create_local_dataframe(
        spark,
        [(0, "Hello", "world again", None)],
        "doc_id bigint, title string, body string, end string",
    )
    text, sections = concat_fields_with_sections(["title", "body", "end"], " ")
    for rule, expected in (
        (TokenAttribution.FIRST, [2, 2, 0]),
        (TokenAttribution.LAST, [1, 3, 0]),
    ):
        (counts,) = collect_token_counts(
            df, count_tokens(text, sections, byte_bpe, rule)
        )
        assert [section["n_tokens"] for section in counts["sections"]] == expected


def test_handles_null_sections_and_empty_input(spark, byte_bpe):
    docs_df = make_documents_df(spark, [None, "two words"])
    counts_col = count_tokens("text", lit(None), byte_bpe)
    assert collect_token_counts(docs_df, counts_col) == [
        {"n_tokens": 0, "sections": []},
        {"n_tokens": 2, "sections": []},
    ]
    assert collect_token_counts(docs_df.limit(0), counts_col) == []
