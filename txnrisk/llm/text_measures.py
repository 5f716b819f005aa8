"""Per-text metrics used by the quality rules. Words are delimited by ASCII whitespace."""

import string
from collections.abc import Callable, Mapping
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa

from txnrisk.llm.texts import (
    is_utf8_start_byte,
    build_byte_mask,
    mix_hash,
    flatten_text_bytes,
    hash_word_windows,
    hash_words,
)

REPEAT_WINDOW = 5

_IS_WORD_BYTE = ~build_byte_mask(string.whitespace.encode())
_IS_WORD_CHAR_START = _IS_WORD_BYTE & is_utf8_start_byte(np.arange(256))
_IS_SYMBOL = build_byte_mask(b"#*$%&|<>")
_IS_UPPERCASE = build_byte_mask(string.ascii_uppercase.encode())
# Count every non-ASCII character as a letter to avoid penalising non-Latin scripts.
_IS_LETTER = build_byte_mask(string.ascii_letters.encode()) | (np.arange(256) >= 0xC0)


def _make_byte_counter(byte_mask: np.ndarray) -> Callable[[pa.Array], np.ndarray]:
    def count_bytes(texts: pa.Array) -> np.ndarray:
        data, offsets = flatten_text_bytes(texts)
        return _count_flags_per_text(byte_mask[data], offsets)

    return count_bytes


def _count_flags_per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.array(
        [np.count_nonzero(text_flags) for text_flags in np.split(flags, offsets)[1:-1]],
        np.int64,
    )


def _count_words(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_text_bytes(texts)
    in_word = _IS_WORD_BYTE[data]
    prev_in_word = np.insert(in_word, 0, False)
    prev_in_word[offsets] = False
    return _count_flags_per_text(in_word & ~prev_in_word[:-1], offsets)


def _make_duplicate_line_counter(
    weight_fn: Callable[[bytes], int],
) -> Callable[[pa.Array], np.ndarray]:
    """Build a metric that sums ``weight_fn`` over the non-blank lines that duplicate an earlier line."""

    def sum_duplicate_weights(text: bytes) -> int:
        lines = list(filter(bytes.strip, text.split(b"\n")))
        return sum(map(weight_fn, lines)) - sum(map(weight_fn, set(lines)))

    return lambda texts: np.fromiter(
        map(sum_duplicate_weights, texts.cast(pa.binary()).fill_null(b"").to_pylist()),
        np.int64,
    )


def _count_repeated_words(texts: pa.Array) -> np.ndarray:
    """Count the words covered by an n-gram that repeats within the same text, including its first occurrence."""
    hashes, counts = hash_word_windows(hash_words(texts), REPEAT_WINDOW)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    duplicate_indices = np.flatnonzero(
        pd.Index(hashes ^ mix_hash(text_indices.view(np.uint64))).duplicated(keep=False)
    )
    # Offset each text by one window length so that windows from different texts never overlap.
    starts = duplicate_indices + REPEAT_WINDOW * text_indices[duplicate_indices]
    newly_covered = np.minimum(np.diff(starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW)
    return np.bincount(
        text_indices[duplicate_indices], newly_covered, len(texts)
    ).astype(np.int64)


TEXT_METRICS: Mapping[str, Callable[[pa.Array], np.ndarray]] = {
    "n_bytes": lambda texts: np.diff(flatten_text_bytes(texts)[1]),
    "n_words": _count_words,
    "word_chars": _make_byte_counter(_IS_WORD_CHAR_START),
    "n_symbols": _make_byte_counter(_IS_SYMBOL),
    "n_letters": _make_byte_counter(_IS_LETTER),
    "n_capitals": _make_byte_counter(_IS_UPPERCASE),
    "n_dup_lines": _make_duplicate_line_counter(bool),
    "dup_line_bytes": _make_duplicate_line_counter(len),
    "n_repeat_words": _count_repeated_words,
}


class LazyTextMetrics:
    """A batch of texts whose ``TEXT_METRICS`` are computed on first access and cached."""

    def __init__(
        self, texts: pa.Array, cached_metrics: Mapping[str, np.ndarray] | None = None
    ) -> None:
        self.texts = texts
        self._known = dict(cached_metrics or {})

    def __getitem__(self, metric: str) -> np.ndarray:
        if metric not in self._known:
            self._known[metric] = TEXT_METRICS[metric](self.texts)
        return self._known[metric]

    def where(self, mask: np.ndarray) -> Self:
        """Filter the texts and their cached metrics by a boolean mask."""
        if mask.all():
            return self
        return type(self)(
            self.texts.filter(mask),
            {name: values[mask] for name, values in self._known.items()},
        )
