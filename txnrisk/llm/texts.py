"""Vectorised helpers for processing a batch of texts as bytes, words and word n-grams."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20

_DEDUP_WINDOW_BYTES = 32 << 20
_UNIT_BATCH_BYTES = 64 << 10
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts to bound the memory used by intermediate arrays."""
    return iter_chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def iter_chunk_slices(sizes: np.ndarray, max_bytes: int) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most ``max_bytes``. An oversized row gets its own slice."""
    ends = np.cumsum(sizes + 1, dtype=np.int64)
    start = 0
    release_memory()
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    ends, (ends[start - 1] if start else 0) + max_bytes, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks, and each allocator would otherwise retain its peak."""
    pa.default_memory_pool().release_unused()
    # NumPy and the tokenizers use the C library's allocator, which PyArrow's memory pools do not release.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def map_chunks(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> pa.Array:
    """Apply ``func`` to each chunk and concatenate the results. It must return one value per text."""
    return pa.concat_arrays(
        [func(texts[chunk]) for chunk in chunks(texts, max_bytes)] or [func(texts)]
    )


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 code point."""
    return data & 0xC0 != 0x80


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


class HashedWords(NamedTuple):
    """The flattened 64-bit word hashes of a batch and the word count of each text."""

    hashes: np.ndarray
    counts: np.ndarray


def hash_words(texts: pa.Array) -> HashedWords:
    """Split on ASCII whitespace (space, tab, line feed, vertical tab, form feed, carriage return) and hash each word."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.not_equal(word_lists.flatten(), "")
    encoded_words = word_lists.flatten().filter(is_non_empty).dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest,
            encoded_words.dictionary.cast(pa.binary()).to_numpy(False),
        ),
        np.uint64,
    )
    text_indices = pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy()
    return HashedWords(
        hashes[encoded_words.indices.to_numpy()],
        np.bincount(text_indices, minlength=len(texts)),
    )


def hash_word_windows(
    words: HashedWords, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of every sliding window of ``window_size`` words, and the window count of each text.

    A text with fewer words produces a single window of all its words, and a text with no words produces none.
    """
    padded = np.insert(
        words.hashes, np.repeat(np.cumsum(words.counts), window_size - 1), 0
    )
    counts = np.maximum(words.counts - window_size + 1, np.minimum(words.counts, 1))
    hashes = np.zeros(max(len(padded) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        hashes = mix_hash(hashes + padded[offset : offset + len(hashes)])
    return (
        hashes[concat_ranges(start_offsets(words.counts + window_size - 1), counts)],
        counts,
    )


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit integers."""
    product = values * _HASH_MULTIPLIER
    return product ^ (product >> np.uint64(32))


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths (an exclusive prefix sum)."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def group_by_label(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort order of the labels, the distinct labels and the count of each."""
    fits_uint16 = len(labels) and 0 <= labels.min() and labels.max() < 1 << 16
    # NumPy uses radix sort for 16-bit integers, which is several times faster than sorting wider types.
    order = np.argsort(
        labels.astype(np.uint16) if fits_uint16 else labels, kind="stable"
    )
    sorted_labels = labels[order]
    group_starts = np.flatnonzero(is_run_start(sorted_labels))
    return order, sorted_labels[group_starts], np.diff(group_starts, append=len(labels))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def encode_by_units(
    texts: pa.Array, separable: np.ndarray, encode: Callable[[pa.Array], pa.Array]
) -> Iterator[tuple[slice, pa.ListArray]]:
    """Yield the token ids of whole texts chunk by chunk, encoding each distinct unit once per deduplication window.

    ``separable[a, b]`` is true if the tokenizer can encode the text on either side of the bytes ``a`` and ``b``
    independently. Texts are split into units at those boundaries, and ``encode`` maps units to lists of ids.
    """
    for window in chunks(texts, _DEDUP_WINDOW_BYTES):
        chunk_slices = [
            slice(window.start + chunk.start, window.start + chunk.stop)
            for chunk in chunks(texts[window])
        ]
        units, unit_offsets = _dictionary_encode_units(
            [texts[chunk_slice] for chunk_slice in chunk_slices], separable
        )
        release_memory()
        distinct_unit_ids = map_chunks(encode, units.dictionary, _UNIT_BATCH_BYTES)
        n_processed = 0
        for chunk_slice, offsets in zip(chunk_slices, unit_offsets, strict=True):
            ids_per_unit = distinct_unit_ids.take(
                units.indices.slice(n_processed, offsets[-1])
            )
            yield chunk_slice, pa.ListArray.from_arrays(
                ids_per_unit.offsets.take(offsets), ids_per_unit.values
            )
            n_processed += offsets[-1]


def _dictionary_encode_units(
    text_chunks: list[pa.Array], separable: np.ndarray
) -> tuple[pa.DictionaryArray, tuple[np.ndarray, ...]]:
    units, unit_offsets = zip(
        *(_split_into_units(texts, separable) for texts in text_chunks), strict=True
    )
    return pa.chunked_array(units).dictionary_encode().combine_chunks(), unit_offsets


def _split_into_units(
    texts: pa.Array, separable: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened units of all texts and the offsets that delimit each text's units."""
    data, text_offsets = flatten_text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = separable.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    units = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return units, np.searchsorted(boundaries, text_offsets)
