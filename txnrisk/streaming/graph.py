"""Streaming job that incrementally updates the card-device graph."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.clock import MINUTE
from txnrisk.models.card_features import KEY_COLUMN
from txnrisk.operators import graph
from txnrisk.operators.joins import LookupTable
from txnrisk.sources.batch_tables import KeyedTable
from txnrisk.sources.workspace import materialize
from txnrisk.streaming.runner import start

GRAPH_TRIGGER = MINUTE
DEVICE_BUCKETS = 32


def _device_bucket(device: str) -> Column:
    return pmod(xxhash64(device), lit(DEVICE_BUCKETS))


def edge_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the edge table, with one row per observed card-device pair, bucketed by device."""
    schema = "card1 bigint, device_info string, amount double, is_fraud int, transactions bigint, last_id bigint"
    sort_columns = col(graph.DEVICE), col(graph.CARD)
    return KeyedTable(
        spark,
        path,
        schema,
        graph.DEVICE,
        _device_bucket,
        sort_columns,
        key=(graph.CARD, graph.DEVICE),
    )


def device_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the device statistics table, with one row per device that has at least one edge."""
    schema = """
        device_info string, device_degree bigint, device_fraud_rate double, is_shared_device int,
        is_card_ring_member int
    """
    return KeyedTable(spark, path, schema, key=(graph.DEVICE,))


def start_graph_stream(
    transactions_df: DataFrame,
    identity_df: DataFrame,
    edges_table: KeyedTable,
    devices_table: KeyedTable,
    checkpoint: str,
    live: bool = True,
) -> StreamingQuery:
    """Start a stream that upserts changed edges and then the statistics of the affected devices.

    The query is stateless. Each micro-batch reads only the identity rows in its ID range and the buckets of its
    devices. Edges are merged exactly once and device statistics are recomputed, so replays are idempotent.
    """

    def update_graph(batch_df: DataFrame, batch_label: str) -> None:
        in_id_range = col(KEY_COLUMN).between(
            *batch_df.agg(F.min(KEY_COLUMN), F.max(KEY_COLUMN)).first()
        )
        new_edges_df = materialize(
            graph.edges(
                batch_df.join(
                    identity_df.where(in_id_range).select(KEY_COLUMN, graph.DEVICE),
                    KEY_COLUMN,
                )
            )
        )
        affected_devices = LookupTable.of(
            new_edges_df.select(graph.DEVICE).distinct(), [graph.DEVICE]
        )
        buckets = edges_table.chunks_of(new_edges_df)
        if buckets:
            existing_edges_df = affected_devices.prune(
                edges_table.read(buckets), spread_by=graph.CARD
            ).join(new_edges_df, list(edges_table.key), "left_semi")
            edges_table.upsert(
                materialize(
                    graph.merge_edges(new_edges_df.unionByName(existing_edges_df))
                ),
                once=batch_label,
            )
            stats_df = graph.device_stats(
                affected_devices.prune(edges_table.read(buckets), spread_by=graph.CARD)
            )
            devices_table.upsert(stats_df.withColumns(graph.ring_flags()))

    input_df = transactions_df.select(
        KEY_COLUMN, graph.CARD, "transaction_amt", "is_fraud"
    )
    return start(input_df, update_graph, checkpoint, GRAPH_TRIGGER if live else None)
