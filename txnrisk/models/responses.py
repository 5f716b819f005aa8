"""Build scoring service responses for full tables or micro-batches of requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, struct

from txnrisk.functions.features import feature_vector
from txnrisk.functions.risk import top_reasons, risk_score_columns
from txnrisk.models.attribution import shap_values_column
from txnrisk.models.payment_features import (
    build_serving_features,
    filter_valid_requests,
)
from txnrisk.models.trees import ModelCard, TreeModel
from txnrisk.operators.feature_store import with_latest_window
from txnrisk.operators.joins import LookupTable

ATTRIBUTION_METHOD = "exact Shapley values of the trees"
SUMMARY_PREFIX = "Score driven primarily by "


def with_feature_vector(df: DataFrame, model_card: ModelCard) -> DataFrame:
    """Assemble the model's feature columns, in input order, into a ``features`` column."""
    return df.withColumn("features", feature_vector(model_card.feature_names))


def build_request_inputs(
    requests_df: DataFrame, snapshot: LookupTable, model_card: ModelCard
) -> DataFrame:
    """Return the valid requests with feature columns and a feature vector, using each user's latest stored window."""
    return with_feature_vector(
        build_serving_features(
            with_latest_window(filter_valid_requests(requests_df), snapshot),
            model_card.vocabulary,
        ),
        model_card,
    )


def with_probabilities(df: DataFrame, **models: TreeModel) -> DataFrame:
    """Add an unrounded probability column for each named model, computed from that model's feature columns."""
    return df.withColumns(
        {
            name: model.probability(feature_vector(model.card.feature_names))
            for name, model in models.items()
        }
    )


def with_prediction(df: DataFrame, model: TreeModel) -> DataFrame:
    """Add ``fraud_probability`` and ``risk_level`` to a DataFrame that has the model's feature columns."""
    return (
        with_probabilities(df, _probability=model)
        .withColumns(risk_score_columns(col("_probability")))
        .drop("_probability")
    )


def responses(
    inputs_df: DataFrame, model: TreeModel, explain: bool = False
) -> DataFrame:
    """Return one response per row of ``build_request_inputs``. ``explain`` adds a struct with the top three factors."""
    model_card = model.card
    response_columns = [
        "request_id",
        "transaction_id",
        "fraud_probability",
        "risk_level",
        "features_used",
    ]
    scored_df = with_prediction(inputs_df, model).withColumn(
        "features_used", lit(list(model_card.feature_names))
    )
    if not explain:
        return scored_df.select(*response_columns)
    shap_df = scored_df.withColumn("_values", shap_values_column(model, "features"))
    explained_df = shap_df.withColumn(
        "top_factors", top_reasons(col("_values"), model_card.feature_names)
    )
    explanation = struct(
        concat(lit(SUMMARY_PREFIX), col("top_factors")[0]["feature"]).alias("summary"),
        "top_factors",
        lit(model_card.version).alias("model_version"),
        lit(ATTRIBUTION_METHOD).alias("explainability_method"),
    )
    return explained_df.select(*response_columns, explanation.alias("explanation"))
