"""Payment model release pipeline: train on an export, evaluate and promote."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from txnrisk.jobs.export import read_export
from txnrisk.jobs.promotion import (
    ModelComparison,
    compare_models,
    load_current_model,
    set_current_model,
)
from txnrisk.jobs.training import CANDIDATE, fit_from_export
from txnrisk.models.boosting import PAYMENT_MODEL, BoostingSettings
from txnrisk.models.trees import TreeModel


def release_from_export(
    spark: SparkSession,
    export_dir: str,
    output_dir: str,
    registry_path: str,
    column_mapping: Mapping[str, str] | None = None,
    settings: BoostingSettings = PAYMENT_MODEL,
) -> ModelComparison:
    """Train a model on an export and promote it if it passes the comparison with the current model.

    The last five days are the holdout set. ``column_mapping`` maps standard column names to export headers where
    they differ. The model, raw holdout and report are written to ``output_dir``, which must be a new directory.
    """
    current_model = load_current_model(spark, registry_path)
    if current_model is None:
        raise LookupError(f"No model is marked as current in {registry_path}.")
    holdout_path = f"{output_dir}/holdout.parquet"
    fit_from_export(
        read_export(spark, export_dir, column_mapping), output_dir, settings
    ).write.parquet(holdout_path)
    candidate = TreeModel.load(spark, output_dir, CANDIDATE)
    comparison = compare_models(
        spark, candidate, current_model, holdout_path, f"{output_dir}/report.json"
    )
    if comparison.promote:
        set_current_model(spark, registry_path, output_dir, CANDIDATE)
    return comparison
