"""DuckDB reference SQL for comparing the candidate and baseline models."""

from txnrisk.plans.monitoring_sql import average_precision_sql
from txnrisk.plans.scoring_sql import TRAINING_FEATURES, predict_probability_sql


def _model_average_precision_sql(model_name: str) -> str:
    predictions_sql = predict_probability_sql(
        TRAINING_FEATURES, "transaction_id, event_ts", model_name
    )
    return average_precision_sql(
        f"(SELECT probability AS score, is_fraud FROM ({predictions_sql}))"
    )


MODEL_COMPARISON = f"""
SELECT *, candidate_auprc - baseline_auprc AS delta,
       coalesce(candidate_auprc >= baseline_auprc - 0.01, false) AS promote
FROM (SELECT {_model_average_precision_sql("candidate")} AS candidate_auprc, {_model_average_precision_sql("baseline")} AS baseline_auprc)
"""
