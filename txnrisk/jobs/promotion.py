"""Evaluation and promotion of a candidate model against the production model."""

from collections.abc import Mapping
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from txnrisk.models.payment_features import build_features_from_export
from txnrisk.models.responses import with_probabilities
from txnrisk.models.trees import TreeModel
from txnrisk.operators.ranking import average_precisions
from txnrisk.sources.batch_tables import KeyedTable
from txnrisk.sources.files import read_dataset, rename_to_standard_columns, write_report
from txnrisk.sources.tables import create_local_dataframe

# Maximum drop in holdout AUPRC allowed for a candidate, since it is trained on newer data.
PROMOTION_TOLERANCE = 0.01


class ModelComparison(NamedTuple):
    """Holdout AUPRC of two models and the promotion decision. A missing metric blocks promotion."""

    candidate_auprc: float | None
    baseline_auprc: float | None
    delta: float | None
    promote: bool

    @classmethod
    def of(cls, candidate: float | None, baseline: float | None) -> Self:
        """Build a comparison by applying the promotion rule to two AUPRC values."""
        if candidate is None or baseline is None:
            return cls(candidate, baseline, None, False)
        return cls(
            candidate,
            baseline,
            candidate - baseline,
            candidate >= baseline - PROMOTION_TOLERANCE,
        )


def compare_models(
    spark: SparkSession,
    candidate: TreeModel,
    baseline: TreeModel,
    holdout: DataFrame | str,
    report_path: str,
    column_mapping: Mapping[str, str] | None = None,
    multiline: bool = True,
) -> ModelComparison:
    """Evaluate both models on a labelled DataFrame or Parquet/CSV path and write the decision as JSON.

    If a model's feature columns are missing, the holdout is treated as raw transactions and features are derived
    with that model's vocabulary. ``column_mapping`` maps standard column names to holdout names where they differ.
    """
    holdout_df = (
        read_dataset(spark, holdout, multiline) if isinstance(holdout, str) else holdout
    )
    scored_df = holdout_df = rename_to_standard_columns(holdout_df, column_mapping)
    for name, model in (("candidate", candidate), ("baseline", baseline)):
        if not set(model.card.feature_names) <= set(holdout_df.columns):
            scored_df = build_features_from_export(scored_df, model.card.vocabulary)
        scored_df = with_probabilities(scored_df, **{name: model})
    comparison = ModelComparison.of(
        **average_precisions(scored_df, ["candidate", "baseline"])
    )
    write_report(spark, report_path, comparison._asdict())
    return comparison


def _registry_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark, path, "role string, folder string, model_name string", key=("role",)
    )


def set_current_model(
    spark: SparkSession, registry_path: str, model_dir: str, model_name: str
) -> None:
    """Register a saved model as the current serving model."""
    registry = _registry_table(spark, registry_path)
    registry.upsert(
        create_local_dataframe(
            spark, [("current", model_dir, model_name)], registry.schema
        )
    )


def load_current_model(spark: SparkSession, registry_path: str) -> TreeModel | None:
    """Load the most recently promoted model, or return None if there is none."""
    entry = (
        _registry_table(spark, registry_path).read().where("role = 'current'").first()
    )
    return (
        None
        if entry is None
        else TreeModel.load(spark, entry["folder"], entry["model_name"])
    )
