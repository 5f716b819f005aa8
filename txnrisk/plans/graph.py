"""Card-device graph queries: graph structure, graph features and fraud ring detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from txnrisk.jobs.cards import write_graph_features
from txnrisk.models.card_features import KEY_COLUMN
from txnrisk.operators import graph
from txnrisk.operators.graph import GRAPH_FEATURES, CardGraph
from txnrisk.operators.link_history import compute_point_in_time_degrees
from txnrisk.operators.sampling import in_stratified_sample, is_time_holdout
from txnrisk.plans.inputs import load_wide_table
from txnrisk.sources.tables import read_table, stream_table
from txnrisk.sources.workspace import new_output_path
from txnrisk.streaming.graph import device_table, edge_table, start_graph_stream
from txnrisk.streaming.runner import run

SAMPLE_SIZE = 10_000


def _load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = (
        "is_fraud",
        "transaction_dt",
        "transaction_amt",
        graph.CARD,
        graph.DEVICE,
    )
    return load_wide_table(spark, data_dir).only(columns).joined()


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one edge per card-device pair, with the amount and label of its last transaction."""
    node_columns = graph.card_node().alias("card_node"), graph.device_node().alias(
        "device_node"
    )
    return graph.edges(_load_transactions(spark, data_dir)).select(
        *node_columns, "amount", "is_fraud"
    )


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all transactions, those that link a card to a device, and the graph's nodes and edges."""
    transaction_count = (
        read_table(spark, data_dir, "card_txns")
        .agg(count("*"))
        .scalar()
        .alias("transaction_count")
    )
    return graph.summary(graph.edges(_load_transactions(spark, data_dir))).select(
        transaction_count, "*"
    )


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree of each node: devices per card and cards per device."""
    return graph.node_degrees(graph.edges(_load_transactions(spark, data_dir)))


def device_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each device's cards whose last transaction on it was fraudulent."""
    return graph.device_stats(graph.edges(_load_transactions(spark, data_dir)))


def graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return fraud ring and account takeover features for each transaction, using the full graph."""
    return write_graph_features(
        _load_transactions(spark, data_dir), new_output_path(spark, "graph_features")
    )


def graph_features_sampled(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return graph features for a random sample stratified by fraud label, with zeros for all other rows."""
    transactions_df = _load_transactions(spark, data_dir)
    is_sampled = in_stratified_sample(
        read_table(spark, data_dir, "card_txns"), KEY_COLUMN, size
    )
    features_df = (
        CardGraph.fit(transactions_df)
        .with_features(transactions_df)
        .withColumn("sampled", is_sampled)
    )
    masked_columns = (
        when(col("sampled"), col(name)).otherwise(0).alias(name)
        for name in GRAPH_FEATURES
    )
    return features_df.select(
        KEY_COLUMN, col("is_fraud").cast("int"), "sampled", *masked_columns
    )


def graph_features_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for the last 20% of the time range, fitting the graph on earlier rows to avoid label leakage."""
    transactions_df = _load_transactions(spark, data_dir)
    is_holdout = is_time_holdout(read_table(spark, data_dir, "card_txns"))
    training_graph = CardGraph.fit(transactions_df.where(~is_holdout))
    return training_graph.with_features(transactions_df.where(is_holdout)).select(
        KEY_COLUMN, *GRAPH_FEATURES
    )


def card_device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each card to its ring, the connected component of cards linked through shared devices."""
    return CardGraph.fit(_load_transactions(spark, data_dir)).rings()


def graph_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the card transactions into edge and device tables, and return the device table."""
    output_dir = new_output_path(spark, "graph_stream")
    edges = edge_table(spark, f"{output_dir}/edges")
    devices = device_table(spark, f"{output_dir}/devices")
    transaction_stream = stream_table(spark, data_dir, "card_txns")
    identity_df = read_table(spark, data_dir, "card_identity")
    run(
        start_graph_stream(
            transaction_stream,
            identity_df,
            edges,
            devices,
            f"{output_dir}/checkpoint",
            live=False,
        )
    )
    return devices.read()


def account_link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time user and device degrees for each payment, using only earlier payments."""
    return compute_point_in_time_degrees(read_table(spark, data_dir, "payments"))
