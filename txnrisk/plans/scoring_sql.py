"""DuckDB reference SQL for the feature and scoring queries."""

from txnrisk.models.payment_features import PAYMENT_FEATURES
from txnrisk.plans.feature_store_sql import LATEST_WINDOWS
from txnrisk.plans.ingestion_sql import DATETIME_PATTERN
from txnrisk.plans.velocity_sql import POINT_IN_TIME_SIGNALS

_REQUEST_TIMESTAMP_PATTERN = (
    f"^({DATETIME_PATTERN})" + r"(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)
_VOCABULARY = "(SELECT vocabulary FROM model_files WHERE model_name = 'baseline')"

_ROW_FEATURES = """
    CASE WHEN amount > -1 THEN ln(1 + amount::DOUBLE) ELSE 0 END AS log_amount,
    (amount = floor(amount))::INT AS amount_rounded, (amount < 10)::INT AS is_micro_txn,
    hour(clock)::INT AS hour_of_day, (isodow(clock) - 1)::INT AS day_of_week,
    (day_of_week >= 5)::INT AS is_weekend, (hour_of_day >= 22 OR hour_of_day <= 6)::INT AS is_night,
    coalesce(list_position(words, merchant_cat), list_position(words, 'unknown')) - 1 AS merchant_cat_enc,
    coalesce(list_position(words, country), list_position(words, 'XX')) - 1 AS country_enc
"""

_PREDICTION_COLUMNS = """
    round(probability, 4) AS fraud_probability,
    CASE WHEN probability > 0.7 THEN 'HIGH' WHEN probability > 0.3 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
"""

TRAINING_FEATURES = f"""
SELECT transaction_id, event_ts, coalesce(is_fraud = 1, false)::INT AS is_fraud, {_ROW_FEATURES},
       txn_count_10m, total_amount_10m::DOUBLE AS total_amount_10m, coalesce(velocity_ratio, 0) AS velocity_ratio,
       coalesce(amount_spike_ratio, 0) AS amount_spike_ratio, unique_merchants_10m, unique_countries_10m, txn_count_1h
FROM (SELECT *, event_ts AT TIME ZONE 'UTC' AS clock, {_VOCABULARY} AS words FROM payments)
JOIN ({POINT_IN_TIME_SIGNALS}) USING (transaction_id, event_ts, user_id, amount)
"""

SERVING_FEATURES = f"""
WITH requests AS (
    SELECT *, try_cast(regexp_extract(ts_text, '{_REQUEST_TIMESTAMP_PATTERN}', 1) AS TIMESTAMP) AS clock, {_VOCABULARY} AS words
    FROM score_requests
)
SELECT request_id, {_ROW_FEATURES},
       coalesce(w.txn_count_10m, 0)::BIGINT AS txn_count_10m, coalesce(total_amount_10m, 0)::DOUBLE AS total_amount_10m,
       1::DOUBLE AS velocity_ratio, 1::DOUBLE AS amount_spike_ratio,
       coalesce(unique_merchants_10m, 0)::BIGINT AS unique_merchants_10m,
       coalesce(unique_countries_10m, 0)::BIGINT AS unique_countries_10m,
       coalesce(w.txn_count_10m, 0)::BIGINT AS txn_count_1h
FROM requests LEFT JOIN ({LATEST_WINDOWS}) w USING (user_id)
WHERE clock IS NOT NULL AND isfinite(amount) AND transaction_id || user_id || merchant_cat || country IS NOT NULL
"""


def predict_probability_sql(
    features_sql: str, key_columns: str, model_name: str
) -> str:
    """Build a query that adds a stored model's ``probability`` to each feature row by traversing its trees."""
    feature_cases = " ".join(
        f"WHEN '{name}' THEN {name}::FLOAT" for name in PAYMENT_FEATURES
    )
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED ({features_sql}),
    walk AS (
        SELECT {key_columns}, unnest((SELECT list(node_id) FROM model_nodes WHERE model_name = '{model_name}' AND node_depth = 0))
               AS node_id
        FROM inputs
        UNION ALL
        SELECT {key_columns}, if((CASE feature_name {feature_cases} END)::DOUBLE < threshold, left_id, right_id)
        FROM walk JOIN model_nodes USING (node_id) JOIN inputs USING ({key_columns}) WHERE NOT is_leaf
    ),
    margins AS (
        SELECT {key_columns}, sum(leaf_value) + (SELECT base_margin FROM model_files WHERE model_name = '{model_name}') AS margin
        FROM walk JOIN model_nodes USING (node_id) WHERE is_leaf GROUP BY {key_columns}
    )
    SELECT inputs.*, 1 / (1 + exp(-margin)) AS probability FROM inputs JOIN margins USING ({key_columns})
    """


REQUEST_PREDICTIONS = f"""
SELECT request_id, transaction_id, {_PREDICTION_COLUMNS}
FROM ({predict_probability_sql(SERVING_FEATURES, "request_id", "baseline")}) JOIN score_requests USING (request_id)
"""

RESPONSES = f"""
SELECT *, (SELECT feature_names FROM model_files WHERE model_name = 'baseline') AS features_used
FROM ({REQUEST_PREDICTIONS})
"""

PAYMENT_PREDICTIONS = f"""
SELECT transaction_id, event_ts, user_id, {_PREDICTION_COLUMNS}
FROM ({predict_probability_sql(TRAINING_FEATURES, "transaction_id, event_ts", "baseline")})
JOIN payments USING (transaction_id, event_ts)
"""

FEATURE_GAINS = """
SELECT model_name, feature_name, count(*) AS split_count, avg(gain) AS mean_gain,
       (row_number() OVER (PARTITION BY model_name ORDER BY mean_gain DESC, feature_name))::INT AS gain_rank
FROM model_nodes WHERE NOT is_leaf GROUP BY model_name, feature_name QUALIFY gain_rank <= 20
"""
