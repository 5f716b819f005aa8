"""Batch scoring of a table of requests."""

from pyspark.sql import DataFrame

from txnrisk.models.onnx import OnnxModel
from txnrisk.models.payment_features import invalid_requests
from txnrisk.models.responses import build_request_inputs, responses
from txnrisk.models.trees import ModelCard, TreeModel
from txnrisk.operators.feature_store import build_serving_snapshot
from txnrisk.sources.tables import repartition_if_few_files
from txnrisk.sources.workspace import write_and_reload


def write_scoring_responses(
    requests: DataFrame,
    windows: DataFrame,
    model: TreeModel,
    output_dir: str,
    explain: bool = False,
) -> DataFrame:
    """Write the ``responses`` and ``invalid_requests`` tables to a new directory and return the responses."""
    invalid_requests(requests).write.parquet(f"{output_dir}/invalid_requests")
    inputs_df = build_request_inputs(
        repartition_if_few_files(requests) if explain else requests,
        build_serving_snapshot(windows),
        model.card,
    )
    return write_and_reload(
        responses(inputs_df, model, explain), f"{output_dir}/responses"
    )


def score_with_onnx(
    requests: DataFrame,
    windows: DataFrame,
    model: OnnxModel | str,
    model_card: ModelCard,
) -> DataFrame:
    """Return the unrounded fraud probability of each valid request, given an ONNX model or its file path."""
    onnx_model = (
        OnnxModel.from_file(requests.sparkSession, model)
        if isinstance(model, str)
        else model
    )
    inputs_df = build_request_inputs(
        requests, build_serving_snapshot(windows), model_card
    )
    return inputs_df.select(
        "request_id", onnx_model.probability("features").alias("fraud_probability")
    )
