"""Shared loaders for query inputs in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txnrisk.jobs.cards import read_card_files
from txnrisk.models.payment_features import build_training_features
from txnrisk.models.responses import build_request_inputs
from txnrisk.models.trees import ModelCard, TreeModel
from txnrisk.operators.feature_store import build_serving_snapshot
from txnrisk.operators.timeline import get_max_time
from txnrisk.operators.wide import WideTable
from txnrisk.sources.tables import (
    read_table,
    repartition_if_few_files,
    stream_table,
    table_path,
)

PRODUCTION_MODEL = "baseline"


def load_payments_with_max_time(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, datetime]:
    """Return the stored payments and their latest event timestamp."""
    payments_df = read_table(spark, data_dir, "payments")
    return payments_df, get_max_time(payments_df)


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw topic messages, repartitioning if needed to parallelize parsing."""
    return repartition_if_few_files(read_table(spark, data_dir, "txn_messages"))


def load_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw topic messages as a stream, repartitioning if needed to parallelize parsing."""
    return repartition_if_few_files(
        stream_table(spark, data_dir, "txn_messages"),
        like=read_table(spark, data_dir, "txn_messages"),
    )


def load_wide_table(spark: SparkSession, data_dir: str) -> WideTable:
    """Load the card transactions with their identity columns, if the data directory has any."""
    paths = (table_path(data_dir, name) for name in ("card_txns", "card_identity"))
    return read_card_files(spark, *paths)


def load_production_model_card(spark: SparkSession, data_dir: str) -> ModelCard:
    """Load the production model's feature order and vocabulary."""
    return ModelCard.load(spark, data_dir, PRODUCTION_MODEL)


def load_production_model(spark: SparkSession, data_dir: str) -> TreeModel:
    """Load the production model."""
    return TreeModel.load(spark, data_dir, PRODUCTION_MODEL)


def load_payment_features(
    spark: SparkSession, data_dir: str, model_card: ModelCard
) -> DataFrame:
    """Return each stored payment with its label and the given model's training features."""
    return build_training_features(
        read_table(spark, data_dir, "payments"), model_card.vocabulary
    )


def load_request_features(
    spark: SparkSession, data_dir: str, model_card: ModelCard
) -> DataFrame:
    """Return each valid scoring request with the given model's serving features."""
    snapshot = build_serving_snapshot(read_table(spark, data_dir, "velocity_store"))
    return build_request_inputs(
        read_table(spark, data_dir, "score_requests"), snapshot, model_card
    )
