"""DuckDB reference SQL for the graph queries."""

_TRANSACTIONS = """(
    SELECT transaction_id, is_fraud, transaction_dt, transaction_amt, card1, device_info,
           5 * (transaction_dt - min(transaction_dt) OVER ())
               > 4 * (max(transaction_dt) OVER () - min(transaction_dt) OVER ()) AS is_holdout
    FROM card_txns LEFT JOIN card_identity USING (transaction_id)
)"""

_DEVICE_FLAGS = "(device_degree > 3)::INT AS is_shared_device, (device_degree > 10)::INT AS is_card_ring_member"


def _edges_sql(condition: str = "true") -> str:
    return f"""(
        SELECT * FROM {_TRANSACTIONS} WHERE card1 IS NOT NULL AND device_info IS NOT NULL AND {condition}
        QUALIFY transaction_id = max(transaction_id) OVER (PARTITION BY card1, device_info)
    )"""


def _graph_features_sql(condition: str, edges_sql: str) -> str:
    return f"""
    WITH edges AS {edges_sql},
    looked_up AS (
        SELECT transaction_id,
               (SELECT count(*) FROM edges e WHERE e.device_info = t.device_info) AS device_degree,
               (SELECT count(*) FROM edges e WHERE e.card1 = t.card1) AS card_degree,
               coalesce((SELECT avg(is_fraud) FROM edges e WHERE e.device_info = t.device_info), 0) AS device_fraud_rate
        FROM {_TRANSACTIONS} t WHERE {condition}
    )
    SELECT *, {_DEVICE_FLAGS} FROM looked_up
    """


EDGES = f"""
SELECT 'card_' || card1 AS card_node, 'device_' || device_info AS device_node, transaction_amt AS amount,
       is_fraud::INT AS is_fraud
FROM {_edges_sql()}
"""

GRAPH_SIZE = f"""
SELECT (SELECT count(*) FROM card_txns) AS transaction_count, count(*) AS linked_count,
       count(DISTINCT card1) AS card_nodes, count(DISTINCT device_info) AS device_nodes,
       count(DISTINCT (card1, device_info)) AS edge_count
FROM {_TRANSACTIONS} WHERE card1 IS NOT NULL AND device_info IS NOT NULL
"""

NODE_DEGREES = f"""
SELECT card_node AS node, 'card' AS node_type, count(*) AS degree FROM ({EDGES}) GROUP BY 1
UNION ALL
SELECT device_node, 'device', count(*) FROM ({EDGES}) GROUP BY 1
"""

DEVICE_FRAUD_RATES = f"""
SELECT device_info, count(*) AS device_degree, sum(is_fraud)::BIGINT AS fraud_edges, avg(is_fraud) AS device_fraud_rate
FROM {_edges_sql()} GROUP BY device_info
"""

FLAGGED_DEVICES = f"SELECT device_info, device_degree, device_fraud_rate, {_DEVICE_FLAGS} FROM ({DEVICE_FRAUD_RATES})"

TRANSACTION_FEATURES = _graph_features_sql("true", _edges_sql())

HOLDOUT_FEATURES = _graph_features_sql("is_holdout", _edges_sql("NOT is_holdout"))

RINGS = f"""
WITH RECURSIVE edges AS {_edges_sql()},
spokes AS (SELECT card1, min(card1) OVER (PARTITION BY device_info) AS hub FROM edges),
links AS (SELECT card1 AS here, hub AS there FROM spokes UNION SELECT hub, card1 FROM spokes),
reached(origin, card1) AS (
    SELECT DISTINCT hub, hub FROM spokes
    UNION
    SELECT origin, there FROM reached JOIN links ON here = card1 AND there > origin
),
members AS (SELECT card1, min(origin) AS ring_id FROM reached GROUP BY card1),
rings AS (
    SELECT ring_id, count(DISTINCT card1) AS ring_cards, count(DISTINCT device_info) AS ring_devices,
           sum(is_fraud)::BIGINT AS ring_fraud_edges
    FROM edges JOIN members USING (card1) GROUP BY ring_id
)
SELECT * FROM members JOIN rings USING (ring_id)
"""

POINT_IN_TIME_DEGREES = """
WITH device_edges AS (
    SELECT p.transaction_id, p.event_ts,
           last(e.is_fraud IS NOT DISTINCT FROM 1 ORDER BY e.event_ts, e.transaction_id) AS fraud
    FROM payments p JOIN payments e ON e.device_id = p.device_id AND e.event_ts < p.event_ts
    GROUP BY p.transaction_id, p.event_ts, e.user_id
),
devices AS (SELECT transaction_id, event_ts, count(*) AS users, avg(fraud::INT) AS rate FROM device_edges GROUP BY ALL),
firsts AS (SELECT user_id, min(event_ts) AS since FROM payments WHERE device_id IS NOT NULL GROUP BY user_id, device_id)
SELECT transaction_id, event_ts, coalesce(users, 0) AS device_degree,
       (SELECT count(*) FROM firsts f WHERE f.user_id = p.user_id AND since < p.event_ts) AS user_degree,
       coalesce(rate, 0) AS device_fraud_rate, (device_degree > 3)::INT AS is_shared_device,
       (device_degree > 10)::INT AS is_ring_member
FROM payments p LEFT JOIN devices USING (transaction_id, event_ts)
"""
