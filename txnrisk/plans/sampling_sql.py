"""DuckDB reference SQL for the deterministic sampling queries."""

from txnrisk.plans.cards_sql import FEATURE_VECTORS
from txnrisk.plans.velocity_sql import NOW


def _class_balance_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS source, count(*) FILTER (is_fraud = 1) AS fraud_count, count(*) - fraud_count AS legit_count,
           fraud_count / nullif(count(*), 0) AS fraud_rate,
           coalesce(legit_count / nullif(fraud_count, 0), 1) AS pos_weight
    FROM {table}
    """


CLASS_BALANCE = (
    f"{_class_balance_sql('payments')} UNION ALL {_class_balance_sql('card_txns')}"
)

NEAREST_FRAUDS = f"""
WITH frauds AS (SELECT transaction_id, features::DOUBLE[] AS features FROM ({FEATURE_VECTORS}) WHERE is_fraud = 1),
distances AS (
    SELECT a.transaction_id, b.transaction_id AS neighbour_id, list_distance(a.features, b.features) AS distance
    FROM frauds a JOIN frauds b ON a.transaction_id != b.transaction_id
)
SELECT transaction_id,
       (row_number() OVER (PARTITION BY transaction_id ORDER BY distance, neighbour_id))::INT AS neighbour_rank,
       neighbour_id, distance
FROM distances QUALIFY neighbour_rank <= 5
"""

LATEST_PAYMENTS = f"""
SELECT transaction_id, event_ts, user_id, amount FROM payments WHERE event_ts >= {NOW} - INTERVAL 1 HOUR
ORDER BY event_ts DESC, transaction_id LIMIT 10000
"""
