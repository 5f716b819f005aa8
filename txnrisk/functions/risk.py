"""Column expressions for the risk scores and explanations in scoring responses."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, sort_array, struct, transform, when

# Exclusive lower bounds on the fraud probability for the high and medium risk levels.
HIGH_RISK_THRESHOLD = 0.7
MEDIUM_RISK_THRESHOLD = 0.3

REPORTED_DECIMALS = 4


def is_alert(probability: Column) -> Column:
    """Return whether an unrounded probability exceeds the fraud alert threshold."""
    return probability > HIGH_RISK_THRESHOLD


def risk_score_columns(probability: Column) -> dict[str, Column]:
    """Return the rounded probability and the risk level, which is derived from the unrounded value."""
    risk_level = (
        when(is_alert(probability), "HIGH")
        .when(probability > MEDIUM_RISK_THRESHOLD, "MEDIUM")
        .otherwise("LOW")
    )
    return {
        "fraud_probability": F.round(probability, REPORTED_DECIMALS),
        "risk_level": risk_level,
    }


def argsort_by_magnitude(values: Column) -> Column:
    """Return array indices sorted by descending absolute value; ties keep their original order."""
    sort_keys = transform(
        values, lambda value, index: struct(-F.abs(value), index.alias("position"))
    )
    return sort_array(sort_keys)["position"]


def top_reasons(
    attributions: Column, feature_names: Sequence[str], top_k: int = 3
) -> Column:
    """Return the top attributions by magnitude as ``(feature, shap_value, direction)``, with ties in feature order."""
    names_array = lit(list(feature_names))

    def build_reason(index: Column) -> Column:
        shap_value = get(attributions, index)
        return struct(
            get(names_array, index).alias("feature"),
            F.round(shap_value, REPORTED_DECIMALS).alias("shap_value"),
            when(shap_value > 0, "increases_fraud_risk")
            .otherwise("decreases_fraud_risk")
            .alias("direction"),
        )

    return transform(
        F.slice(argsort_by_magnitude(attributions), 1, top_k), build_reason
    )
