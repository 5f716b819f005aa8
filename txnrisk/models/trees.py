"""Boosted-tree models, stored as tables and evaluated on Arrow batches.

A model consists of one row in ``model_files`` and its rows in ``model_nodes``. Trained and deployed models
share this format, so the same code can score, explain and compare them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import arrow_udf, avg, col, count, desc, lit, row_number

from txnrisk.functions.arrow import to_matrix
from txnrisk.functions.numbers import sigmoid
from txnrisk.operators.encoding import Encoder
from txnrisk.sources import schemas, storage
from txnrisk.sources.tables import create_local_dataframe, read_table, table_path

# The model is sent to every executor; at this limit it uses about 100 MB on each.
MAX_NODES = 2_000_000

_ENCODER_FIELD = "vocabularies"
_CARD_FIELDS = ("model_name", "model_version", "feature_names", "vocabulary")


def read_model_fields(
    spark: SparkSession, model_dir: str, name: str, *fields: Column | str
) -> Row:
    """Read the given fields from a model's row in ``model_files``."""
    row = (
        read_table(spark, model_dir, "model_files")
        .where(col("model_name") == name)
        .select(*fields)
        .first()
    )
    if row is None:
        raise LookupError(f"No model named {name!r} in {model_dir}.")
    return row


@dataclass(frozen=True)
class ModelCard:
    """Model metadata: name, version and expected input features.

    The vocabulary is either one category list shared by all encoded columns, or an encoder with one per column.
    """

    name: str
    version: str
    feature_names: Sequence[str]
    vocabulary: Sequence[str] | Encoder = ()

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str, name: str) -> Self:
        """Load the metadata of a saved model."""
        return cls._from_fields(
            spark, model_dir, read_model_fields(spark, model_dir, name, *_CARD_FIELDS)
        )

    @classmethod
    def _from_fields(
        cls, spark: SparkSession, model_dir: str, fields: Sequence
    ) -> Self:
        *metadata, vocabulary = fields
        has_encoder = not vocabulary and storage.exists(
            spark, f"{model_dir}/{_ENCODER_FIELD}"
        )
        return cls(
            *metadata,
            (
                Encoder.load(spark, f"{model_dir}/{_ENCODER_FIELD}")
                if has_encoder
                else vocabulary
            ),
        )


@dataclass(frozen=True)
class Forest:
    """A model's nodes as parallel arrays. ``children`` holds array indices, and a leaf points to itself."""

    roots: np.ndarray
    children: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    depth: int

    @classmethod
    def from_nodes(cls, nodes: pa.Table, feature_names: Sequence[str]) -> Self:
        """Build the arrays from a node table."""
        nodes_pdf = (
            nodes.to_pandas().sort_values(["tree_no", "node_id"]).set_index("node_id")
        )
        feature_indices = {name: index for index, name in enumerate(feature_names)}
        return cls(
            roots=np.flatnonzero(nodes_pdf["node_depth"] == 0),
            children=np.column_stack(
                [
                    nodes_pdf.index.get_indexer(nodes_pdf[side])
                    for side in ("left_id", "right_id")
                ]
            ),
            feature=nodes_pdf["feature_name"]
            .map(feature_indices)
            .mask(nodes_pdf["is_leaf"], 0)
            .astype(np.intp)
            .to_numpy(),
            threshold=nodes_pdf["threshold"].to_numpy(),
            value=nodes_pdf["leaf_value"].to_numpy(),
            cover=nodes_pdf["cover"].to_numpy(),
            depth=int(nodes_pdf["node_depth"].to_numpy().max(initial=0)),
        )

    def leaf_sums(self, vectors: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values across all trees. Tree traversal is vectorized over the rows."""
        flat_values = vectors.ravel()
        row_offsets = np.arange(len(vectors)) * vectors.shape[1]
        sums = np.zeros(len(vectors))
        for root in self.roots:
            node = np.full(len(vectors), root)
            for _ in range(self.depth):
                goes_right = flat_values.take(
                    row_offsets + self.feature.take(node)
                ) >= self.threshold.take(node)
                node = self.children.take(2 * node + goes_right)
            sums += self.value.take(node)
        return sums


@dataclass(frozen=True)
class TreeModel:
    """A boosted-tree model. A row takes the left branch when its float32 feature value is below the threshold."""

    card: ModelCard
    base_margin: float
    nodes: pa.Table

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str, name: str) -> Self:
        """Load a saved model."""
        base_margin, *card_fields = read_model_fields(
            spark, model_dir, name, "base_margin", *_CARD_FIELDS
        )
        nodes_df = (
            read_table(spark, model_dir, "model_nodes")
            .where(col("model_name") == name)
            .drop("model_name")
        )
        if nodes_df.count() > MAX_NODES:
            raise ValueError(f"The model {name!r} has more than {MAX_NODES} nodes.")
        return cls(
            ModelCard._from_fields(spark, model_dir, card_fields),
            base_margin,
            nodes_df.toArrow(),
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write both model tables and the encoder, if any. They must not already exist in ``model_dir``."""
        card = self.card
        nodes_df = spark.createDataFrame(self.nodes).withColumn(
            "model_name", lit(card.name)
        )
        nodes_df.write.parquet(table_path(model_dir, "model_nodes"))
        vocabulary = card.vocabulary
        if isinstance(vocabulary, Encoder):
            vocabulary.save(f"{model_dir}/{_ENCODER_FIELD}")
            vocabulary = ()
        row = (
            card.name,
            card.version,
            self.base_margin,
            list(card.feature_names),
            list(vocabulary),
            b"",
        )
        create_local_dataframe(spark, [row], schemas.MODEL_FILES).write.parquet(
            table_path(model_dir, "model_files")
        )

    def forest(self) -> Forest:
        """Convert the nodes to the array representation used for scoring on executors."""
        return Forest.from_nodes(self.nodes, self.card.feature_names)

    def margin(self, features: Column | str) -> Column:
        """Return the log-odds of fraud for a float array in the model's feature order."""
        forest = self.forest()

        @arrow_udf("double")
        def leaf_sums(vectors: pa.Array) -> pa.Array:
            return pa.array(forest.leaf_sums(to_matrix(vectors)))

        return leaf_sums(features) + self.base_margin

    def probability(self, features: Column | str) -> Column:
        """Return the probability of fraud for a float array in the model's feature order."""
        return sigmoid(self.margin(features))


def rank_features_by_gain(nodes_df: DataFrame, top: int = 20) -> DataFrame:
    """Return each model's top features by mean split gain, breaking ties by feature name."""
    gains_df = (
        nodes_df.where(~col("is_leaf"))
        .groupBy("model_name", "feature_name")
        .agg(count("*").alias("split_count"), avg("gain").alias("mean_gain"))
    )
    rank = row_number().over(
        Window.partitionBy("model_name").orderBy(desc("mean_gain"), "feature_name")
    )
    return gains_df.withColumn("gain_rank", rank).where(col("gain_rank") <= top)
