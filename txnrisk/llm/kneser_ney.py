"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998) over the bytes of UTF-8 text.

A byte-level model needs no vocabulary or word boundaries, so it works for any script. Byte n-grams also
repeat so often that pre-aggregating their counts within each task eliminates nearly all of the shuffle.

An n-gram is encoded as an integer with one non-zero base-256 digit per symbol. Dropping its last digit
gives its context, and dropping its first gives the n-gram that it backs off to.

The model is a table with one ``weight`` per ``gram``, such that a text's log-probability is the sum of
the weights of its n-grams of every order, including the empty n-gram; missing n-grams have weight 0.
This combines probabilities and back-off weights into one value (Heafield, Koehn and Lavie, 2012), so that
scoring is a single equi-join.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    col,
    explode,
    get,
    inline,
    least,
    lit,
    log,
    log1p,
    sequence,
    shiftright,
    struct,
    when,
)

from txnrisk.llm.documents import sanitize_text
from txnrisk.llm.texts import is_run_start, chunks, flatten_text_bytes
from txnrisk.sources.workspace import keeps_only_result, materialize

DEFAULT_ORDER = 5
MAX_ORDER = 7
# The 256 byte values plus the end-of-text marker.
ALPHABET_SIZE = 257
# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Each byte is encoded as its value plus one, which never collides with these markers in valid UTF-8.
_BEGIN, _END = 0xFE, 0xFF


def extract_longest_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest n-gram ending at each symbol, including begin and end markers, and the count per text."""
    data, offsets = flatten_text_bytes(texts)
    separator = np.array([_END, *[0] * MAX_ORDER, _BEGIN], np.uint8)
    digits = np.insert(
        data + 1, np.repeat(offsets, len(separator)), np.tile(separator, len(offsets))
    )[:-1]
    windows = np.ndarray(len(digits) - MAX_ORDER, ">i8", digits, strides=(1,))
    return (windows.astype(np.int64) & _suffix_mask(order))[
        digits[MAX_ORDER:] != 0
    ], np.diff(offsets) + 2


def iter_suffixes(
    ngrams: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 0 to ``order``, yield a mask of the n-grams at least that long and their suffixes."""
    for length in range(order + 1):
        has_suffix = ngrams >= (_suffix_mask(length) + 1) >> 8
        yield has_suffix, ngrams[has_suffix] & _suffix_mask(length)


@keeps_only_result
def train(trusted: DataFrame, order: int = DEFAULT_ORDER) -> DataFrame:
    """Train the model on the full ``text`` of every row and return a table of ``gram`` and ``weight``.

    Null text is treated as empty, and rows are not deduplicated. Empty input yields a uniform distribution.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 1 and {MAX_ORDER}.")
    counts = materialize(
        _compute_adjusted_counts(materialize(_compute_raw_counts(trusted, order)))
    )
    discount = get(
        get(lit(_estimate_discounts(counts, order)), col("order") - 1),
        least("count", lit(3)) - 1,
    )
    # A context has at most ALPHABET_SIZE continuations, so these window partitions and the joins below stay small.
    context_window = Window.partitionBy("context")
    context_total = F.sum("count").over(context_window)
    smoothed = materialize(
        counts.withColumns(
            {"context": shiftright("gram", 8), "discount": discount}
        ).withColumns(
            {
                "own": (col("count") - col("discount")) / context_total,
                "backoff": F.sum("discount").over(context_window) / context_total,
            }
        )
    )
    return _compute_ngram_weights(smoothed, order)


def ngram_order(ngram: Column) -> Column:
    """Return the number of symbols in an n-gram."""
    return sum(
        (ngram > _suffix_mask(length)).cast("int") for length in range(MAX_ORDER)
    )


def _suffix_mask(length: int) -> int:
    return (1 << 8 * length) - 1


def _ngram_suffix(ngram: Column, length: Column) -> Column:
    return ngram.bitwiseAND(
        call_function("shiftleft", lit(1).cast("bigint"), 8 * length) - 1
    )


def _compute_raw_counts(trusted: DataFrame, order: int) -> DataFrame:
    def count_chunk(texts: pa.Array) -> pa.RecordBatch:
        ngrams = np.sort(extract_longest_ngrams(texts, order)[0])
        run_starts = np.flatnonzero(is_run_start(ngrams))
        return pa.record_batch(
            {
                "gram": ngrams[run_starts],
                "count": np.diff(run_starts, append=len(ngrams)),
            }
        )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"] for batch in batches if batch.num_rows):
            chunk_counts = pa.Table.from_batches(
                [count_chunk(texts[chunk]) for chunk in chunks(texts)]
            )
            batch_counts = chunk_counts.group_by("gram", use_threads=False).aggregate(
                [("count", "sum")]
            )
            yield from batch_counts.select(["gram", "count_sum"]).to_batches()

    partial_counts = trusted.select(sanitize_text("text").alias("text")).mapInArrow(
        count_batches, "gram bigint, count_sum bigint"
    )
    return (
        partial_counts.where(col("gram") != _BEGIN)
        .groupBy("gram")
        .agg(F.sum("count_sum").alias("count"))
    )


def _compute_adjusted_counts(raw_counts: DataFrame) -> DataFrame:
    """Add lower-order n-grams with their continuation counts, the number of distinct symbols that precede each."""
    ngram, length = col("gram"), col("length")
    suffix_lengths = raw_counts.select(
        "gram", explode(sequence(lit(1), ngram_order(ngram))).alias("length")
    ).where(length > 1)
    left_extensions = suffix_lengths.select(
        _ngram_suffix(ngram, length).alias("longer"),
        _ngram_suffix(ngram, length - 1).alias("gram"),
    )
    return raw_counts.unionByName(
        left_extensions.distinct().groupBy("gram").count()
    ).withColumn("order", ngram_order(ngram))


def _estimate_discounts(counts: DataFrame, order: int) -> list[list[float]]:
    histogram_rows = (
        counts.where("count <= 4").groupBy("order", "count").agg(F.count("*")).collect()
    )
    counts_of_counts = {
        (length, count): n_ngrams for length, count, n_ngrams in histogram_rows
    }

    def estimate_for_order(length: int) -> list[float]:
        n_with_count = {
            count: counts_of_counts.get((length, count), 0) for count in (1, 2, 3, 4)
        }
        if all(n_with_count.values()):
            ratio = n_with_count[1] / (n_with_count[1] + 2 * n_with_count[2])
            discounts = [
                count
                - (count + 1) * ratio * n_with_count[count + 1] / n_with_count[count]
                for count in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return discounts
        return list(FALLBACK_DISCOUNTS)

    return [estimate_for_order(length) for length in range(1, order + 1)]


def _compute_ngram_weights(smoothed: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's weight: its log-probability gain over backing off, plus its log back-off as a context."""
    empty_ngram = smoothed.sparkSession.range(1).toDF("gram")
    lower_order_probs = empty_ngram.withColumn("probability", lit(1 / ALPHABET_SIZE))
    terms = [
        empty_ngram.withColumn("weight", lit(-math.log(ALPHABET_SIZE))),
        smoothed.groupBy(col("context").alias("gram")).agg(
            log(F.max("backoff")).alias("weight")
        ),
    ]
    backoff_prob = col("backoff") * col("lower")
    for length in range(1, order + 1):
        ngrams = smoothed.where(col("order") == length).withColumn(
            "ending", _ngram_suffix(col("gram"), lit(length - 1))
        )
        joined = ngrams.join(lower_order_probs.toDF("ending", "lower"), "ending")
        terms.append(
            joined.select("gram", log1p(col("own") / backoff_prob).alias("weight"))
        )
        lower_order_probs = joined.select(
            "gram", (col("own") + backoff_prob).alias("probability")
        )
    # The begin marker is given, not predicted, so cancel the weight that the empty n-gram contributes for it.
    begin_correction = struct(
        lit(_BEGIN).cast("bigint").alias("gram"), (-col("weight")).alias("weight")
    )
    entries = array_compact(
        array(struct("gram", "weight"), when(col("gram") == 0, begin_correction))
    )
    all_terms = reduce(DataFrame.unionByName, terms).select(inline(entries))
    return all_terms.groupBy("gram").agg(F.sum("weight").alias("weight"))
