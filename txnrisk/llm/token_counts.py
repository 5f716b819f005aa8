"""Count tokens per field or section from a single encoding of the whole document.

Encoding sections separately would change the tokens at their boundaries, so the counts would not sum to the
document total. Instead, each token is mapped to its character span and matched to the sections by a sorted
interval join within the task, so tokens are never shuffled.
"""

from collections.abc import Iterator, Sequence
from enum import Enum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat,
    lit,
    split,
    struct,
    transform,
)

from txnrisk.functions.arrow import to_list_array
from txnrisk.llm.byte_bpe import ByteBpe
from txnrisk.llm.documents import sanitize_text
from txnrisk.llm.texts import (
    is_utf8_start_byte,
    is_run_start,
    concat_ranges,
    start_offsets,
    flatten_text_bytes,
)

SECTIONS_SCHEMA = "array<struct<name: string, start: bigint, length: bigint>>"

_COUNTED_SECTION_SCHEMA = "struct<name: string, start: bigint, end: bigint, n_tokens: double, n_crossing: bigint>"


class TokenAttribution(Enum):
    """How to attribute a token that spans multiple sections."""

    FIRST = "the section of its first character"
    LAST = "the section of its last character"
    SHARED = "each section, in proportion to its characters there"


def count_tokens(
    text: Column | str,
    sections: Column,
    tokenizer: ByteBpe,
    rule: TokenAttribution = TokenAttribution.LAST,
) -> Column:
    """Return a struct of the text's total ``n_tokens`` and its ``sections`` with their token counts.

    Each input section has a ``name``, and a ``start`` and ``length`` in code points. If its start is null, it
    begins where the previous section ends. Sections may overlap or leave gaps, and are clipped to the text.
    Each output section has a ``name``, ``start``, ``end``, the ``n_tokens`` attributed by ``rule``, and
    ``n_crossing``, the number of tokens that cross its boundaries. Under every rule, the counts sum to the total
    if the sections partition the text. ``LAST`` is the default because a token includes its word's leading space.

    Null text and null sections are treated as empty, and a null or negative length as 0.
    """

    @arrow_udf(f"n_tokens bigint, sections array<{_COUNTED_SECTION_SCHEMA}>")
    def attribute_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = tokenizer.open()
        for texts, batch_sections in batches:
            chunk_counts = (
                _count_section_tokens(
                    texts[chunk], ids, encoder.token_bytes, batch_sections[chunk], rule
                )
                for chunk, ids in encoder.encode(texts)
            )
            yield pa.concat_arrays(chunk_counts)

    return attribute_tokens(
        sanitize_text(text),
        coalesce(sections.cast(SECTIONS_SCHEMA), array().cast(SECTIONS_SCHEMA)),
    )


def split_into_sections(text: Column | str, boundary: str) -> Column:
    """Split a text after each match of ``boundary`` into contiguous sections, named by their zero-based index.

    The pattern must have a bounded length. Use ``\\n`` for lines or ``[.!?]\\s`` for sentences.
    """
    parts = F.filter(
        split(sanitize_text(text), f"(?<={boundary})"), lambda part: part != ""
    )
    return transform(
        parts,
        lambda part, index: _make_relative_section(
            index.cast("string"), F.length(part)
        ),
    )


def concat_fields_with_sections(
    column_names: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated text of the columns and one section per column, including its trailing separator."""
    fields = [
        concat(sanitize_text(name), lit(separator)) for name in column_names[:-1]
    ] + [sanitize_text(column_names[-1])]
    sections = (
        _make_relative_section(lit(name), F.length(field))
        for name, field in zip(column_names, fields, strict=True)
    )
    return concat(*fields), array(*sections)


def _make_relative_section(name: Column, length: Column) -> Column:
    return struct(
        name.alias("name"),
        lit(None).cast("bigint").alias("start"),
        length.alias("length"),
    )


def _count_section_tokens(
    texts: pa.Array,
    ids: pa.Array,
    token_bytes: np.ndarray,
    sections: pa.Array,
    rule: TokenAttribution,
) -> pa.Array:
    """Count tokens per section, using chunk-wide character offsets so that a single join covers all texts."""
    data, byte_offsets = flatten_text_bytes(texts)
    char_offsets = np.insert(np.cumsum(is_utf8_start_byte(data), dtype=np.int32), 0, 0)
    token_sizes = token_bytes[ids.flatten().to_numpy()]
    # A token that contains only part of a multi-byte character spans that whole character.
    token_starts = char_offsets[start_offsets(token_sizes) + 1] - 1
    token_ends = char_offsets[np.cumsum(token_sizes)]

    section_counts, (names, raw_starts, lengths) = (
        sections.value_lengths().to_numpy(),
        sections.flatten().flatten(),
    )
    text_starts = np.repeat(char_offsets[byte_offsets[:-1]], section_counts)
    text_lengths = np.repeat(np.diff(char_offsets[byte_offsets]), section_counts)
    starts, ends = (
        np.clip(bound, 0, text_lengths)
        for bound in _compute_section_bounds(raw_starts, lengths, section_counts)
    )
    n_tokens, n_crossing = _join(
        token_starts, token_ends, text_starts + starts, text_starts + ends, rule
    )

    fields = {
        "name": names,
        "start": starts,
        "end": ends,
        "n_tokens": n_tokens,
        "n_crossing": n_crossing,
    }
    counted_sections = to_list_array(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)), section_counts
    )
    return pa.StructArray.from_arrays(
        [ids.value_lengths().cast(pa.int64()), counted_sections],
        ["n_tokens", "sections"],
    )


def _compute_section_bounds(
    raw_starts: pa.Array, raw_lengths: pa.Array, section_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.clip(raw_lengths.fill_null(0).to_numpy(), 0, 1 << 32)
    is_anchor = raw_starts.is_valid().to_numpy(False) | is_run_start(
        np.repeat(np.arange(len(section_counts)), section_counts)
    )
    anchor_indices = np.flatnonzero(is_anchor)[np.cumsum(is_anchor) - 1]
    offsets = start_offsets(lengths)
    starts = (
        raw_starts.fill_null(0).to_numpy()[anchor_indices]
        + offsets
        - offsets[anchor_indices]
    )
    return starts, starts + lengths


def _join(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: TokenAttribution,
) -> tuple[np.ndarray, np.ndarray]:
    """Interval-join tokens to sections. Token starts and ends are sorted, so each section overlaps a contiguous range."""
    first_token = np.searchsorted(token_ends, starts, "right")
    n_overlapping = np.where(
        starts < ends, np.searchsorted(token_starts, ends) - first_token, 0
    )
    token_indices = concat_ranges(first_token, n_overlapping)
    section_indices = np.repeat(np.arange(len(starts)), n_overlapping)
    chars_before = np.maximum(starts[section_indices] - token_starts[token_indices], 0)
    chars_after = np.maximum(token_ends[token_indices] - ends[section_indices], 0)
    if rule == TokenAttribution.SHARED:
        weights = (
            1
            - (chars_before + chars_after) / (token_ends - token_starts)[token_indices]
        )
    else:
        weights = (chars_before if rule == TokenAttribution.FIRST else chars_after) == 0
    n_tokens = np.bincount(section_indices, weights, len(starts)).astype(np.float64)
    return n_tokens, np.bincount(
        section_indices[chars_before + chars_after > 0], minlength=len(starts)
    )
