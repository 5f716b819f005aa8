"""Exact top-k inner product search over a vector-approximation file (Weber, Schek and Blott, 1998).

The VA-file quantizes each component to a few bits that identify its grid cell. Scanning the cells bounds
every distance (here, the negated inner product) and prunes all but a few candidates per query. Candidates
are then reranked with their exact vectors, in order of their distance lower bound and in batches that
double in size, until no remaining candidate can displace the kth result.

Both tables have ``vec_id`` and ``vector`` columns. Integer vectors give exact integer scores. A row is
dropped if its vector or id is null, if a component is null or non-finite, or if the squared norm
overflows the score type. Shorter vectors are treated as zero-padded. Rows are deduplicated by id,
keeping the vector that sorts highest.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    zip_with,
)
from pyspark.sql.types import IntegralType

from txnrisk.llm.approximations import (
    CANDIDATE_SCHEMA,
    PAGE_SCHEMA,
    quantize_vectors,
    scan_candidates,
)
from txnrisk.llm.documents import deduplicate_by_id, compute_num_partitions
from txnrisk.operators.joins import LookupTable
from txnrisk.sources.workspace import keeps_only_result, materialize

CELL_BITS = 6
VECTORS_PER_PAGE = 2_048
VECTORS_PER_STRIPE = 1 << 16
QUERIES_PER_BLOCK = 512


@keeps_only_result
def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_own_id: bool = False,
    cell_bits: int = CELL_BITS,
    stripe_vectors: int = VECTORS_PER_STRIPE,
) -> DataFrame:
    """Return up to ``k`` highest-scoring vectors per query, breaking ties by ascending id.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Each task scans one stripe
    of the VA-file for one block of queries, so its memory use is independent of the size of either table.
    """
    if k < 1 or not 1 <= cell_bits <= 8:
        raise ValueError(
            "k must be positive, and a cell must have between 1 and 8 bits."
        )
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (queries, vectors)
    )
    queries = materialize(
        _clean_vectors(queries, is_integral).toDF("query_id", "query")
    )
    # Keep k + 1 copies of each duplicate vector: a result holds at most k, and one may be excluded as the query's own id.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    ranked_df = _clean_vectors(vectors, is_integral).withColumn("copy", duplicate_rank)
    vectors = materialize(ranked_df.where(col("copy") <= k + 1).drop("copy"))

    def build_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, VECTORS_PER_PAGE):
                yield quantize_vectors(
                    batch.slice(start, VECTORS_PER_PAGE), cell_bits, is_integral
                )

    num_stripes = max(1, math.ceil(vectors.count() / stripe_vectors))
    num_blocks = compute_num_partitions(
        queries.sparkSession, queries.count(), QUERIES_PER_BLOCK
    )
    pages_df = vectors.mapInArrow(build_pages, PAGE_SCHEMA)
    candidates_df = (
        _group_by_tile(
            queries, col("query_id"), "block", num_blocks, "stripe", num_stripes
        )
        .cogroup(
            _group_by_tile(
                pages_df, col("ids")[0], "stripe", num_stripes, "block", num_blocks
            )
        )
        .applyInArrow(
            lambda block, stripe: scan_candidates(
                block, stripe, k, cell_bits, is_integral, exclude_own_id
            ),
            CANDIDATE_SCHEMA,
        )
    )
    return _rerank_candidates(materialize(candidates_df), queries, vectors, k)


def _clean_vectors(df: DataFrame, is_integral: bool) -> DataFrame:
    vector = col("vector").cast("array<bigint>" if is_integral else "array<double>")
    squared_norm = aggregate(
        vector.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    max_score = np.iinfo(np.int64).max if is_integral else np.finfo(np.float64).max
    valid_df = df.where(squared_norm < float(max_score) * (1 - 1e-9))
    return deduplicate_by_id(
        valid_df.select(col("vec_id").cast("bigint"), vector), "vec_id", by="vector"
    )


def _group_by_tile(
    df: DataFrame,
    key: Column,
    own: str,
    num_buckets: int,
    replica_axis: str,
    num_replicas: int,
) -> GroupedData:
    """Hash-partition rows along the ``own`` axis of the tile grid and replicate them along ``replica_axis``."""
    bucketed_df = df.withColumn(own, pmod(F.hash(key), lit(num_buckets)))
    return bucketed_df.withColumn(
        replica_axis, explode(sequence(lit(0), lit(num_replicas - 1)))
    ).groupBy("block", "stripe")


def _rerank_candidates(
    candidates_df: DataFrame, queries: DataFrame, vectors: DataFrame, k: int
) -> DataFrame:
    bound_window = Window.partitionBy("query_id").orderBy(desc("at_most"), "vec_id")
    score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    query_lookup = LookupTable.of(queries, ["query_id"])
    top_k_df = None
    batch_size = 2 * k
    while True:
        pending_df = candidates_df.withColumn("turn", row_number().over(bound_window))
        scored_df = _exact_scores(
            materialize(pending_df.where(col("turn") <= batch_size)),
            query_lookup,
            vectors,
        )
        merged_df = (
            scored_df
            if top_k_df is None
            else scored_df.unionByName(top_k_df.drop("rank"))
        )
        top_k_df = materialize(
            merged_df.withColumn("rank", row_number().over(score_window)).where(
                col("rank") <= k
            )
        )
        kth_df = top_k_df.where(col("rank") == k).select(
            "query_id", "score", col("vec_id").alias("kth_id")
        )
        unscored_df = pending_df.where(col("turn") > batch_size).join(
            kth_df, "query_id"
        )
        remaining_df = unscored_df.where(
            "at_most > score OR (at_most = score AND vec_id < kth_id)"
        )
        candidates_df = materialize(remaining_df.select(*candidates_df.columns))
        batch_size = 2 * batch_size
        if candidates_df.count() == 0:
            return top_k_df.select("query_id", "rank", "vec_id", "score")


def _exact_scores(
    pairs: DataFrame, queries: LookupTable, vectors: DataFrame
) -> DataFrame:
    candidate_ids = LookupTable.of(pairs.select("vec_id").distinct(), ["vec_id"])
    vector_lookup = LookupTable.of(
        candidate_ids.prune(vectors, spread_by="vec_id"), ["vec_id"]
    )
    joined_df = queries.attach(
        vector_lookup.attach(pairs, spread_by="query_id"),
        spread_by="vec_id",
        unjoined=pairs,
    )
    zero = lit(0).cast(vectors.schema["vector"].dataType.elementType)
    products = zip_with(
        "query", "vector", lambda left, right: coalesce(left * right, zero)
    )
    score = aggregate(products, zero, lambda acc, x: acc + x)
    return joined_df.select("query_id", "vec_id", score.alias("score"))
