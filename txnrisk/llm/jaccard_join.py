"""An exact Jaccard similarity join over word shingles using vertical partitioning (Rong et al., 2017).

The global shingle order is partitioned into fragments, which splits each document into segments. The
overlap of two documents is computed per fragment and summed per pair. Candidate pairs are pruned with
the prefix and positional filters (Xiao et al., 2008), neither of which introduces false negatives.

Words are delimited by ASCII whitespace. A text with fewer words than the shingle size yields one shingle.
A null text or one without words has no shingles and matches nothing. Rows with a null ``doc_id`` are
ignored, and rows that share a ``doc_id`` are deduplicated by keeping the maximum text.
"""

import sys
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from txnrisk.functions.numbers import floor_div
from txnrisk.llm.documents import deduplicate_by_id, sanitize_text, exclude_by_ids
from txnrisk.llm.shingles import (
    HASH_BITS,
    doc_frequency_bound,
    summarise_shingle_set,
    with_shared_keys,
)
from txnrisk.operators.components import connected_components, map_to_representatives
from txnrisk.operators.joins import LookupTable
from txnrisk.sources.workspace import keeps_only_result, materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75

# Each frequency band is split into 2 ** _FRAGMENT_BITS fragments.
_FRAGMENT_BITS = 2
# Documents that share a key are joined in tiles (salt buckets) of roughly this size.
_DOCUMENTS_PER_TILE = 256


class SimilarPairs(NamedTuple):
    """The result of a similarity join, excluding pairs of documents with identical shingle sets.

    ``members`` has ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id with the same set.
    ``links`` has the class ids ``left`` < ``right``, their ``overlap`` and their ``jaccard`` similarity.
    """

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> SimilarPairs:
    """Find all pairs of distinct shingle sets whose Jaccard similarity is at least ``min_percent`` / 100."""
    corpus = _CorpusIndex.of(docs, min_percent, shingle_words)
    candidates = _find_cross_group_candidates(
        corpus.prefixes.withColumn("group", col("doc_id"))
    )
    return SimilarPairs(corpus.members, corpus.links_among(candidates))


@keeps_only_result
def similar_groups(
    docs: DataFrame,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Cluster documents into the connected components of the ``find_similar_pairs`` graph.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.

    A large cluster of near-duplicates has a quadratic number of edges, but few are needed to connect it.
    Documents are first compared with two pivots per key. All remaining candidate pairs are then compared,
    except those already in the same component.
    """
    corpus = _CorpusIndex.of(docs, min_percent, shingle_words)
    pivot_components = connected_components(
        corpus.links_among(_find_pivot_candidates(corpus.prefixes))
    )
    grouped_prefixes = map_to_representatives(
        corpus.prefixes.withColumn("group", col("doc_id")),
        "group",
        pivot_components,
        spread_by="doc_id",
    )
    cross_links = materialize(
        corpus.links_among(_find_cross_group_candidates(materialize(grouped_prefixes)))
    )
    merged_components = connected_components(
        map_to_representatives(
            map_to_representatives(cross_links, "left", pivot_components, "right"),
            "right",
            pivot_components,
            "left",
        )
    )
    assignments = materialize(
        map_to_representatives(
            map_to_representatives(
                corpus.members, "class_id", pivot_components, "doc_id"
            ),
            "class_id",
            merged_components,
            "doc_id",
        )
    )
    return _with_min_doc_id(assignments, "class_id", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the document with the smallest id in each ``similar_groups`` component, with its columns unchanged."""
    unique_docs = deduplicate_by_id(docs, "doc_id", by="text")
    return exclude_by_ids(
        unique_docs,
        similar_groups(unique_docs, min_percent, shingle_words).where(
            "doc_id != component_id"
        ),
    )


@dataclass(frozen=True)
class _CorpusIndex:
    """Equivalence classes of identical shingle sets, with keys and prefixes for those that share enough to match."""

    min_percent: int
    members: DataFrame
    sets: DataFrame
    prefixes: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, min_percent: int, shingle_words: int) -> Self:
        if not 0 < min_percent <= 100:
            raise ValueError(
                "The least similarity must be above 0 and at most 100 percent."
            )
        texts = docs.select(
            col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
        )
        texts = deduplicate_by_id(texts, "doc_id", by="text")
        summaries = materialize(
            texts.select(
                "doc_id", summarise_shingle_set(col("text"), shingle_words).alias("set")
            )
        )
        fingerprint = when(col("set.n_shingles") > 0, col("set.fingerprint")).alias(
            "fingerprint"
        )
        fingerprints = summaries.select("doc_id", "set.n_shingles", fingerprint)
        members = materialize(_with_min_doc_id(fingerprints, "fingerprint", "class_id"))

        size, keys = col("n_shingles"), col("keys")
        min_keys = (floor_div(min_percent * size - 1, 100) + 1).alias("min_keys")
        representatives = members.where("doc_id = class_id AND n_shingles > 0").select(
            "doc_id", size, min_keys
        )
        sets = materialize(
            with_shared_keys(
                texts,
                shingle_words,
                members.agg(F.sum(size)).first()[0] or 0,
                representatives,
            )
        )
        # Shingles unique to a document sort first in the global order, so they count towards the prefix length.
        prefix = F.slice(keys, 1, (F.size(keys) - col("min_keys") + 1).cast("int"))
        prefixes = sets.select(
            "doc_id", size, _keys_with_size_bounds(prefix, min_percent).alias("prefix")
        )
        return cls(min_percent, members, sets, prefixes)

    def links_among(self, candidates: DataFrame) -> DataFrame:
        """Sum each candidate pair's per-fragment overlaps and keep the pairs that meet the similarity threshold."""
        pairs = candidates.select(
            least("one.doc_id", "other.doc_id").alias("left"),
            greatest("one.doc_id", "other.doc_id").alias("right"),
            (col("one.n_shingles") + col("other.n_shingles")).alias("sizes"),
        )
        pairs = materialize(pairs.distinct())
        candidate_ids = LookupTable.of(
            pairs.select(explode(array("left", "right")).alias("doc_id")).distinct(),
            ["doc_id"],
        )
        fragment_lookup, segment_lookup = _split_into_segments(
            candidate_ids.prune(self.sets, spread_by="doc_id")
        )
        pairs_with_fragments = fragment_lookup.attach(
            pairs.withColumn("doc_id", col("left")), spread_by="right"
        )
        joined = pair_fragments = materialize(
            pairs_with_fragments.select(
                *pairs.columns, explode("fragments").alias("fragment")
            )
        )
        for side, other_side in (("left", "right"), ("right", "left")):
            current_df, base_df = (
                df.withColumn("doc_id", col(side)) for df in (joined, pair_fragments)
            )
            joined = segment_lookup.attach(
                current_df, other_side, base_df
            ).withColumnRenamed("keys", f"{side}_keys")
        partial_overlap = array_size(array_intersect("left_keys", "right_keys"))
        pair_overlaps = joined.groupBy(*pairs.columns).agg(
            F.sum(partial_overlap).alias("overlap")
        )
        overlap = col("overlap")
        union = col("sizes") - col("overlap")
        matches = pair_overlaps.where(100 * overlap >= self.min_percent * union)
        return matches.select(
            "left", "right", overlap, (overlap / union).alias("jaccard")
        )


def _split_into_segments(sets: DataFrame) -> tuple[LookupTable, LookupTable]:
    """Return lookups of each document's ``fragments`` and its ``keys`` per fragment. The latter is never broadcast."""

    def fragment_id(key: Column) -> Column:
        return shiftright(key, HASH_BITS - _FRAGMENT_BITS)

    with_fragments = sets.withColumn(
        "fragments", array_distinct(transform("keys", fragment_id))
    )
    exploded = with_fragments.select(
        "doc_id", explode("fragments").alias("fragment"), "keys"
    )
    segments = materialize(
        exploded.withColumn(
            "keys", F.filter("keys", lambda key: fragment_id(key) == col("fragment"))
        )
    )
    fragment_lookup = LookupTable.of(
        segments.groupBy("doc_id").agg(collect_list("fragment").alias("fragments")),
        ["doc_id"],
    )
    return fragment_lookup, LookupTable(
        segments, ["doc_id", "fragment"], size_bytes=sys.maxsize
    )


def _keys_with_size_bounds(prefix: Column, min_percent: int) -> Column:
    """Pair each ``key`` with ``reach``, the maximum size of a matching set if this is the first key they share."""

    def build_posting(key: Column, position: Column) -> Column:
        max_overlap = (F.size("keys") - position).cast("bigint")
        max_size = floor_div((100 + min_percent) * max_overlap, min_percent) - col(
            "n_shingles"
        )
        return struct(key.alias("key"), max_size.alias("reach"))

    return transform(prefix, build_posting)


def _build_postings(prefixes: DataFrame) -> DataFrame:
    """Explode prefixes into one row per ``key``, with all other columns nested in the struct ``one``."""
    exploded = prefixes.select("*", inline("prefix")).drop("prefix")
    return exploded.select("key", struct(*exploded.drop("key").columns).alias("one"))


def _join_postings(postings: DataFrame, other_postings: DataFrame) -> DataFrame:
    """Join postings on ``key`` and apply the positional filter. Frequent keys are salted into tiles to limit skew."""
    n_tiles = ceil(doc_frequency_bound(col("key")) / _DOCUMENTS_PER_TILE)
    salted = postings.withColumn("tile", pmod(xxhash64("one.doc_id"), n_tiles))
    replicated = other_postings.withColumn(
        "tile", explode(sequence(lit(0), n_tiles - 1))
    )
    joined = salted.join(replicated, ["key", "tile"])
    return joined.where(
        "one.n_shingles <= other.reach AND other.n_shingles <= one.reach"
    )


def _find_pivot_candidates(prefixes: DataFrame) -> DataFrame:
    """Pair documents with two pivots per key.

    One pivot is the document in which the key comes earliest relative to its size, which is likely an
    original. The other is chosen pseudo-randomly by hash.
    """
    postings = _build_postings(prefixes)
    central_pivot = max_by(
        "one", struct(col("one.reach") / col("one.n_shingles"), "one.doc_id")
    )
    random_pivot = min_by("one", xxhash64("one.doc_id"))
    pivots = postings.groupBy("key").agg(
        count("*").alias("holders"), array(central_pivot, random_pivot).alias("pivots")
    )
    pivot_postings = pivots.where("holders > 1").select(
        "key", explode(array_distinct("pivots")).alias("other")
    )
    return _join_postings(postings, pivot_postings).where("one.doc_id != other.doc_id")


def _find_cross_group_candidates(prefixes: DataFrame) -> DataFrame:
    """Find all candidate pairs whose ``group`` differs. At least one side is outside the key's largest group."""
    postings = _build_postings(prefixes)
    doc_count = count("*").alias("holders")
    group_stats = postings.groupBy("key", "one.group").agg(
        doc_count, F.min("one.n_shingles").alias("least")
    )
    largest_group = max_by("group", struct("holders", "group")).alias("largest")
    key_stats = group_stats.groupBy("key").agg(
        count("*").alias("groups"), largest_group, F.min("least").alias("least")
    )
    multi_group_keys = LookupTable.of(
        key_stats.where("groups > 1").drop("groups"), ["key"]
    )
    eligible_postings = materialize(
        multi_group_keys.attach(postings, spread_by="one.doc_id").where(
            "one.reach >= least"
        )
    )
    smaller_group_postings = eligible_postings.where("one.group != largest").select(
        "key", col("one").alias("other")
    )
    return _join_postings(eligible_postings, smaller_group_postings).where(
        "one.group = largest OR one.group < other.group"
    )


def _with_min_doc_id(df: DataFrame, key_col: str, output_col: str) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and the minimum id per key. Rows with a null key keep their own id."""
    groups = df.groupBy(key_col).agg(
        F.min("doc_id").alias("smallest"), count("*").alias("n_rows")
    )
    joined = LookupTable.of(
        groups.where("n_rows > 1").drop("n_rows"), [key_col]
    ).attach(df, spread_by="doc_id")
    return joined.select(
        "doc_id", "n_shingles", coalesce("smallest", "doc_id").alias(output_col)
    )
