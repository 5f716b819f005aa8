"""A quality classifier that compares perplexity under a model of trusted text with a per-language threshold.

The model is never broadcast or collected. Documents are hash-partitioned into blocks, each block looks up
its distinct n-grams in the model's shards, and the returned weights are summed per document. An n-gram is
therefore requested once per block however frequent it is, and block and shard sizes do not grow with the corpus.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    exp,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from txnrisk.functions.arrow import to_list_array
from txnrisk.llm.documents import compute_num_partitions, sanitize_text
from txnrisk.llm.kneser_ney import extract_longest_ngrams, ngram_order, iter_suffixes
from txnrisk.llm.texts import (
    CHUNK_BYTES,
    is_run_start,
    group_by_label,
    map_chunks,
    iter_chunk_slices,
    start_offsets,
)
from txnrisk.operators.joins import LookupTable
from txnrisk.operators.quantiles import compute_summary_stats
from txnrisk.sources.workspace import keeps_only_result

BLOCK_BYTES = 32 << 20
NGRAMS_PER_SHARD = 1 << 18
DEFAULT_QUANTILE = 0.75
DEFAULT_TOLERANCE = 2.0

_ROW_BYTES = 64
_SHARD_PRIME = 2_147_483_659


def filter_by_perplexity(
    docs: DataFrame,
    model: DataFrame,
    quantile: float = DEFAULT_QUANTILE,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return the documents that ``classify`` keeps, with their columns unchanged.

    Each row is classified by its own text and language, even if its ``doc_id`` is null or duplicated.
    """

    # A struct makes the join key null-safe: structs compare equal even when their fields are null.
    def build_join_key(text_hash: Column) -> Column:
        return struct(
            col("doc_id").cast("bigint").alias("doc_id"), "lang", text_hash
        ).alias("identity")

    classified = classify(docs, model, quantile, tolerance)
    rejected_keys = LookupTable.of(
        classified.where(~col("kept"))
        .select(build_join_key(col("text_hash")))
        .distinct(),
        ["identity"],
    )
    keyed_docs = docs.select(build_join_key(_text_hash()), struct("*").alias("row"))
    return rejected_keys.exclude(keyed_docs, spread_by="identity").select("row.*")


@keeps_only_result
def classify(
    docs: DataFrame,
    model: DataFrame,
    quantile: float = DEFAULT_QUANTILE,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return the output of ``score`` with ``max_perplexity`` and ``kept`` columns added.

    A language's threshold is ``tolerance`` times the exact ``quantile`` of its documents' perplexities.
    Values are deduplicated first, so duplicate documents cannot shift the threshold. A tolerance of 1 always
    rejects the same fraction; a higher one leaves a clean corpus intact. The threshold is inclusive, and a
    null language forms its own group.
    """
    scores = score(docs, model).withColumn("language", struct("lang"))
    distinct_scores = scores.select("language", "perplexity").distinct()
    quantiles = compute_summary_stats(
        distinct_scores, ["language"], "perplexity", {"usual": quantile}
    )
    thresholds = LookupTable.of(
        quantiles.select(
            "language", (tolerance * col("usual")).alias("max_perplexity")
        ),
        ["language"],
    )
    with_thresholds = thresholds.attach(scores, spread_by="doc_id").drop("language")
    return with_thresholds.withColumn(
        "kept", col("perplexity") <= col("max_perplexity")
    )


@keeps_only_result
def score(
    docs: DataFrame,
    model: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    shard_grams: int = NGRAMS_PER_SHARD,
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_symbols``, ``log_probability`` and per-symbol ``perplexity`` for each row.

    The symbols are the bytes of the full ``text`` plus an end marker, so a null or empty text has one symbol.
    The ``text_hash`` column distinguishes rows that share an id.
    """
    spark = docs.sparkSession
    n_ngrams, order = model.agg(count("*"), F.max(ngram_order(col("gram")))).first()
    texts = docs.select(
        col("doc_id").cast("bigint"), "lang", sanitize_text("text").alias("text")
    )
    n_blocks = compute_num_partitions(
        spark,
        texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0,
        block_bytes,
    )
    # Use at least as many shards as blocks, so that a shard receives no more lookups than a block sends.
    n_shards = max(compute_num_partitions(spark, n_ngrams, shard_grams), n_blocks)

    @arrow_udf("binary")
    def compress_texts(batch: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(1).compress
        return map_chunks(
            lambda chunk: pa.array(
                [compress(text.as_buffer()) for text in chunk], pa.binary()
            ),
            batch,
        )

    def build_requests(block: pa.Table) -> pa.Table:
        _, ngrams, shard_ids, counts = _build_lookup_requests(block, order, n_shards)
        block_ids = pa.repeat(block["block"][0], len(shard_ids))
        return pa.table(
            {
                "shard": shard_ids,
                "asker": block_ids,
                "grams": to_list_array(ngrams, counts),
            }
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        weights = (
            responses.sort_by("shard")["weights"].combine_chunks().flatten().to_numpy()
        )
        n_symbols, log_probability = _sum_weights(block, weights, order, n_shards)
        doc_keys = block.select(["doc_id", "lang", "text_hash"])
        return doc_keys.append_column("n_symbols", [n_symbols]).append_column(
            "log_probability", [log_probability]
        )

    block_id = pmod(xxhash64("doc_id", "text"), lit(n_blocks)).alias("block")
    payload_cols = octet_length("text").alias("n_bytes"), compress_texts("text").alias(
        "text"
    )
    blocks = texts.select(
        block_id, "doc_id", "lang", _text_hash(), *payload_cols
    ).repartition(n_blocks, "block")
    requests = blocks.groupBy("block").applyInArrow(
        build_requests, "shard bigint, asker bigint, grams array<bigint>"
    )
    shards = model.select(
        (col("gram") % _SHARD_PRIME % n_shards).alias("shard"), "gram", "weight"
    )
    responses = (
        requests.groupBy("shard")
        .cogroup(shards.groupBy("shard"))
        .applyInArrow(
            _lookup_weights, "shard bigint, asker bigint, weights array<float>"
        )
    )
    scores = (
        blocks.groupBy("block")
        .cogroup(responses.repartition(n_blocks, "asker").groupBy("asker"))
        .applyInArrow(
            score_block,
            "doc_id bigint, lang string, text_hash bigint, n_symbols bigint, log_probability double",
        )
    )
    return scores.withColumn(
        "perplexity", exp(-col("log_probability") / col("n_symbols"))
    )


def _text_hash() -> Column:
    return xxhash64(sanitize_text("text")).alias("text_hash")


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def _iter_ngrams_by_chunk(
    block: pa.Table, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a block's longest n-grams and their count per text, decompressing only one chunk at a time."""
    decompress = zstandard.ZstdDecompressor().decompress
    for chunk in iter_chunk_slices(block["n_bytes"].to_numpy(), CHUNK_BYTES // 2):
        yield extract_longest_ngrams(
            pa.array(
                map(decompress, block["text"][chunk].to_pylist()), pa.large_binary()
            ),
            order,
        )


def _build_lookup_requests(
    block: pa.Table, order: int, n_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct longest n-grams, its n-grams of all orders by shard, and the shard ids and counts."""
    longest_ngrams = np.zeros(0, np.int64)
    for chunk_ngrams, _ in _iter_ngrams_by_chunk(block, order):
        longest_ngrams = _sorted_unique(np.concatenate([longest_ngrams, chunk_ngrams]))
    ngrams = _sorted_unique(
        np.concatenate(
            [suffixes for _, suffixes in iter_suffixes(longest_ngrams, order)]
        )
    )
    shard_order, shard_ids, counts = group_by_label(ngrams % _SHARD_PRIME % n_shards)
    return longest_ngrams, ngrams[shard_order], shard_ids, counts


def _lookup_weights(questions: pa.Table, shard: pa.Table) -> pa.Table:
    requested_ngrams = questions["grams"].combine_chunks()
    indices = pd.Index(shard["gram"].to_numpy()).get_indexer(
        requested_ngrams.flatten().to_numpy()
    )
    # Missing n-grams get index -1, which selects the appended weight of 0.
    weights = np.append(shard["weight"].to_numpy(), 0).astype(np.float32)[indices]
    return questions.drop_columns("grams").append_column(
        "weights", to_list_array(weights, requested_ngrams.value_lengths().to_numpy())
    )


def _sum_weights(
    block: pa.Table, weights: np.ndarray, order: int, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's symbol count and log-probability.

    Responses do not include their n-grams, so the requests are rebuilt in the same order to align the weights.
    """
    longest_ngrams, requested_ngrams, _, _ = _build_lookup_requests(
        block, order, n_shards
    )
    requested_index = pd.Index(requested_ngrams)
    longest_index = pd.Index(longest_ngrams)
    weight_sums = np.zeros(len(longest_ngrams))
    for has_suffix, suffixes in iter_suffixes(longest_ngrams, order):
        weight_sums[has_suffix] += weights[requested_index.get_indexer(suffixes)]
    symbol_counts, log_probabilities = [], []
    for ngrams, counts in _iter_ngrams_by_chunk(block, order):
        symbol_counts.append(counts - 1)
        log_probabilities.append(
            np.add.reduceat(
                weight_sums[longest_index.get_indexer(ngrams)], start_offsets(counts)
            )
        )
    return np.concatenate(symbol_counts), np.concatenate(log_probabilities)
