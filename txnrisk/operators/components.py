"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each node is merged into the node with the lowest random priority among itself and its neighbours. This shrinks
any graph, including long chains, by a constant factor, so the number of iterations is logarithmic. An iteration
is one aggregation and two lookup joins, all of which spread a high-degree node's edges across many tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, struct

from txnrisk.functions.numbers import seeded_hash
from txnrisk.operators.joins import LookupTable
from txnrisk.session import MAX_REMAINDER_EDGES, get_size_limit
from txnrisk.sources.workspace import materialize


def connected_components(edges_df: DataFrame) -> LookupTable:
    """Map each ``node`` to its ``leader``, the representative node of its connected component.

    ``edges_df`` has the integer columns ``left`` and ``right``. Nodes with only self-loops are omitted.
    """
    contractions = []
    edges_df = _normalize_edges(edges_df)
    while edges_df.count() > get_size_limit(edges_df.sparkSession, MAX_REMAINDER_EDGES):
        representatives = _choose_representatives(edges_df, seed=len(contractions))
        left_mapped_df = map_to_representatives(
            edges_df, "left", representatives, spread_by="right"
        )
        edges_df = _normalize_edges(
            map_to_representatives(
                left_mapped_df, "right", representatives, spread_by="left"
            )
        )
        contractions.append(representatives)
    components = LookupTable.of(
        edges_df.coalesce(1).mapInArrow(
            _union_find_remaining_edges, "node bigint, leader bigint"
        ),
        ["node"],
    )
    for representatives in reversed(contractions):
        members_df = map_to_representatives(
            representatives.table.toDF("member", "group"),
            "group",
            components,
            spread_by="member",
        )
        components = LookupTable.of(members_df.toDF("node", "leader"), ["node"])
    return components


def map_to_representatives(
    df: DataFrame, node_col: str, representatives: LookupTable, spread_by: str
) -> DataFrame:
    """Replace each node in ``node_col`` with its representative. Unmatched nodes are left unchanged."""
    joined_df = representatives.attach(df.withColumn("node", col(node_col)), spread_by)
    return joined_df.withColumn(node_col, coalesce("leader", "node")).select(
        *df.columns
    )


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    ordered_df = edges_df.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )
    return materialize(ordered_df.where(col("left") != col("right")).distinct())


def _choose_representatives(edges_df: DataFrame, seed: int) -> LookupTable:
    def priority_struct(node_col: str) -> Column:
        return struct(
            seeded_hash(seed, "leader", node_col).alias("priority"),
            col(node_col).alias("leader"),
        )

    neighbours_df = edges_df.toDF("node", "neighbour").unionByName(
        edges_df.toDF("neighbour", "node")
    )
    min_priority = F.min(least(priority_struct("node"), priority_struct("neighbour")))
    return LookupTable.of(
        neighbours_df.groupBy("node").agg(min_priority["leader"].alias("leader")),
        ["node"],
    )


def _union_find_remaining_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run in-memory union-find on the remaining edges. The caller must ensure they fit in one task."""
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        for left, right in zip(
            batch["left"].to_pylist(), batch["right"].to_pylist(), strict=True
        ):
            parents[find(left)] = find(right)
    nodes = list(parents)
    yield pa.record_batch(
        {
            "node": np.array(nodes, np.int64),
            "leader": np.array(list(map(find, nodes)), np.int64),
        }
    )
