"""Represent documents as sets of word shingles, globally ordered by ascending document frequency.

A shingle is identified by a hash of its ASCII-lowercased words. Its key combines that hash with the log2 of
its document frequency in the high bits, so sorting by key gives the global order.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, lit, shiftright

from txnrisk.functions.arrow import to_list_array
from txnrisk.llm.documents import compute_num_partitions
from txnrisk.llm.texts import (
    CHUNK_BYTES,
    is_run_start,
    chunks,
    group_by_label,
    map_chunks,
    concat_ranges,
    hash_word_windows,
    hash_words,
)
from txnrisk.session import MIN_HOT_KEY_ROWS, get_size_limit

HASH_BITS = 57
ENTRIES_PER_SHARD = 1 << 20
MAX_HOT_SHINGLES = 1 << 20

# Splitting texts into words uses about 15 times the input size in memory.
_SPLIT_BYTES = 1 << 20
_SAMPLES_PER_HOT_SHINGLE = 8
_PRIME, _MULTIPLIER = 2**31 - 1, 1_327_217_885


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    return [
        shingles
        for chunk in chunks(texts, _SPLIT_BYTES)
        for shingles in _compute_chunk_shingle_sets(texts[chunk], shingle_size)
    ]


def _compute_chunk_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    hashes, counts = hash_word_windows(hash_words(pc.ascii_lower(texts)), shingle_size)
    sorted_hashes = map(
        np.sort, np.split(hashes.view(np.int64), np.cumsum(counts))[:-1]
    )
    return [shingles[is_run_start(shingles)] for shingles in sorted_hashes]


def summarise_shingle_set(text: Column, shingle_size: int) -> Column:
    """Return a struct of ``n_shingles`` and a 128-bit ``fingerprint`` that is identical for equal shingle sets."""

    def summarise_chunk(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, shingle_size)
        fields = [
            pa.array(map(len, shingle_sets), pa.int64()),
            pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        ]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "fingerprint"])

    @arrow_udf("n_shingles bigint, fingerprint binary")
    def summarise_batch(texts: pa.Array) -> pa.Array:
        return map_chunks(summarise_chunk, texts)

    return summarise_batch(text)


def doc_frequency_bound(key: Column) -> Column:
    """Return the next power of two above the document frequency of the key's shingle."""
    return F.pow(2, shiftright(key, HASH_BITS) + 1)


def with_shared_keys(
    texts: DataFrame, shingle_size: int, n_entries: int, target_docs: DataFrame
) -> DataFrame:
    """Add a sorted ``keys`` column to ``target_docs`` for the shingles that also occur in another document.

    ``target_docs`` has a unique ``doc_id`` and a ``min_keys`` column; documents with fewer keys are dropped.

    The ``n_entries`` (document, shingle) pairs are partitioned by shingle and counted per shard. Hot shingles
    are partitioned by document instead to avoid skew; their counts are estimates, which only affect their
    position in the global order. The shared entries are then repartitioned by document.
    """
    n_shards = compute_num_partitions(texts.sparkSession, n_entries, ENTRIES_PER_SHARD)
    hot_shingles, hot_counts = _find_hot_shingles(texts, shingle_size)

    def shard_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_index = pd.Index(hot_shingles)
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in chunks(batch["text"], 2 * CHUNK_BYTES)
        ):
            shingle_sets = compute_shingle_sets(rows["text"], shingle_size)
            shingles = np.concatenate(shingle_sets)
            doc_ids = np.repeat(rows["doc_id"].to_numpy(), list(map(len, shingle_sets)))
            shard_ids = shingles % n_shards
            is_hot = hot_index.get_indexer(shingles) >= 0
            shard_ids[is_hot] = _doc_shard_id(doc_ids[is_hot], n_shards)
            order, shards, counts = group_by_label(shard_ids)
            columns = [
                shards,
                to_list_array(shingles[order], counts),
                to_list_array(doc_ids[order], counts),
            ]
            yield pa.record_batch(columns, ["shard", "shingles", "holders"])

    def compute_shared_keys(shard: pa.Table) -> pa.Table:
        shingles, doc_ids = (
            pc.list_flatten(shard[name]).to_numpy() for name in ("shingles", "holders")
        )
        codes, distinct_shingles = pd.factorize(shingles)
        frequencies = np.bincount(codes)
        hot_positions = pd.Index(hot_shingles).get_indexer(distinct_shingles)
        frequencies[hot_positions >= 0] = hot_counts[hot_positions[hot_positions >= 0]]
        shared_indices = np.flatnonzero(frequencies[codes] > 1)
        log_frequencies = np.log2(frequencies[codes[shared_indices]]).astype(np.int64)
        keys = (log_frequencies << HASH_BITS) | (
            shingles[shared_indices] % (1 << HASH_BITS)
        )
        order, doc_shards, counts = group_by_label(
            _doc_shard_id(doc_ids[shared_indices], n_shards)
        )
        list_columns = (
            to_list_array(values[order], counts)
            for values in (keys, doc_ids[shared_indices])
        )
        return pa.table([doc_shards, *list_columns], ["home", "keys", "holders"])

    sharded_shingles = texts.mapInArrow(
        shard_shingles, "shard bigint, shingles array<bigint>, holders array<bigint>"
    )
    shared_keys = sharded_shingles.groupBy("shard").applyInArrow(
        compute_shared_keys, "home bigint, keys array<bigint>, holders array<bigint>"
    )
    sharded_docs = target_docs.withColumn(
        "home", _doc_shard_id(col("doc_id"), n_shards)
    )
    schema = target_docs.withColumn("keys", lit(None).cast("array<bigint>")).schema
    return (
        sharded_docs.groupBy("home")
        .cogroup(shared_keys.groupBy("home"))
        .applyInArrow(_collect_doc_keys, schema)
    )


def _doc_shard_id(doc_id: np.ndarray | Column, n_shards: int) -> np.ndarray | Column:
    """Hash a document id to the same shard in NumPy and Spark, even though their modulo differs for negative values."""
    return (doc_id % _PRIME + _PRIME) * _MULTIPLIER % _PRIME % n_shards


def _collect_doc_keys(docs: pa.Table, entries: pa.Table) -> pa.Table:
    keys, doc_ids = (
        pc.list_flatten(entries[name]).to_numpy() for name in ("keys", "holders")
    )
    order = np.lexsort([keys, doc_ids])
    starts, ends = (
        np.searchsorted(doc_ids[order], docs["doc_id"].to_numpy(), side)
        for side in ("left", "right")
    )
    has_min_keys = ends - starts >= docs["min_keys"].to_numpy()
    counts = (ends - starts)[has_min_keys]
    key_lists = to_list_array(
        keys[order[concat_ranges(starts[has_min_keys], counts)]], counts
    )
    return (
        docs.drop_columns("home").filter(has_min_keys).append_column("keys", key_lists)
    )


def _find_hot_shingles(
    texts: DataFrame, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``MAX_HOT_SHINGLES`` very frequent shingles and their counts, estimated from a sample."""
    fraction = min(
        1.0,
        _SAMPLES_PER_HOT_SHINGLE / get_size_limit(texts.sparkSession, MIN_HOT_KEY_ROWS),
    )

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sampled_texts in (
            batch["text"][chunk] for batch in batches for chunk in chunks(batch["text"])
        ):
            yield pa.record_batch(
                {
                    "shingle": np.concatenate(
                        compute_shingle_sets(sampled_texts, shingle_size)
                    )
                }
            )

    counts = (
        texts.sample(fraction, seed=0)
        .mapInArrow(explode_shingles, "shingle bigint")
        .groupBy("shingle")
        .count()
    )
    frequent_shingles = counts.where(col("count") >= _SAMPLES_PER_HOT_SHINGLE)
    top_shingles = (
        frequent_shingles.orderBy(desc("count"), "shingle")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
    )
    return top_shingles["shingle"].to_numpy(), (
        top_shingles["count"].to_numpy() / fraction
    ).astype(np.int64)
