"""DuckDB reference SQL for the feature store queries."""

from txnrisk.plans.ingestion_sql import VALID_EVENTS
from txnrisk.plans.velocity_sql import NOW

_METRIC_COLUMNS = (
    "txn_count_10m, total_amount_10m, unique_merchants_10m, unique_countries_10m"
)

EVENT_WINDOWS = f"""
SELECT *, time_bucket(INTERVAL 1 MINUTE, event_ts) - to_minutes(back) AS window_start,
       window_start + INTERVAL 10 MINUTES AS window_end
FROM (SELECT *, unnest(range(10)) AS back FROM ({VALID_EVENTS}))
"""

WINDOW_AGGREGATES = """
    user_id, window_start, window_end, count(*) AS txn_count_10m, round(sum(amount), 2) AS total_amount_10m,
    count(DISTINCT merchant_cat) AS unique_merchants_10m, count(DISTINCT country) AS unique_countries_10m
"""

SLIDING_WINDOWS = f"SELECT {WINDOW_AGGREGATES} FROM ({EVENT_WINDOWS}) GROUP BY ALL"

MERGED_STORE = f"""
WITH fresh AS ({SLIDING_WINDOWS})
SELECT user_id, window_start, window_end, {_METRIC_COLUMNS}, 'kept' AS change
FROM velocity_store ANTI JOIN fresh USING (user_id, window_start)
UNION ALL
SELECT user_id, window_start, f.window_end, f.txn_count_10m::INT, try_cast(f.total_amount_10m AS DECIMAL(12,2)),
       f.unique_merchants_10m::INT, f.unique_countries_10m::INT, if(s.window_end IS NULL, 'inserted', 'updated')
FROM fresh f LEFT JOIN velocity_store s USING (user_id, window_start)
"""

LATEST_WINDOWS = f"""
SELECT user_id, window_start, window_end, {_METRIC_COLUMNS} FROM velocity_store
QUALIFY window_start = max(window_start) OVER (PARTITION BY user_id)
"""

REQUESTS_WITH_LATEST_WINDOW = f"""
SELECT request_id, user_id, window_start IS NOT NULL AS found, window_start, window_end, {_METRIC_COLUMNS}
FROM score_requests LEFT JOIN ({LATEST_WINDOWS}) USING (user_id)
"""

PAYMENTS_WITH_CLOSED_WINDOW = f"""
WITH windows AS (FROM velocity_store QUALIFY window_start = max(window_start) OVER (PARTITION BY user_id, window_end))
SELECT transaction_id, event_ts, p.user_id, window_start, window_end, {_METRIC_COLUMNS}
FROM payments p ASOF LEFT JOIN windows w ON p.user_id = w.user_id AND event_ts >= window_end
"""

EXPORTED_ROWS = f"""
SELECT transaction_id, p.user_id, event_ts, amount, merchant_cat, country, coalesce(is_fraud, 0)::SMALLINT AS is_fraud,
       coalesce(txn_count_10m, 0) AS txn_count_10m, coalesce(total_amount_10m, 0)::DECIMAL(12,2) AS total_amount_10m,
       coalesce(unique_merchants_10m, 0) AS unique_merchants_10m,
       coalesce(unique_countries_10m, 0) AS unique_countries_10m
FROM payments p ASOF LEFT JOIN velocity_store w ON p.user_id = w.user_id AND event_ts >= window_start
WHERE event_ts >= {NOW} - INTERVAL 720 HOURS
"""

REPLAYED_STORE = f"""
WITH copies AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, event_ts) - to_minutes(back) AS window_start,
           window_start + INTERVAL 10 MINUTES AS window_end
    FROM (SELECT *, unnest(range(10)) AS back FROM payments WHERE COLUMNS(*) IS NOT NULL)
),
fresh AS (SELECT {WINDOW_AGGREGATES} FROM copies GROUP BY ALL)
SELECT user_id, window_start, window_end, {_METRIC_COLUMNS} FROM velocity_store ANTI JOIN fresh USING (user_id, window_start)
UNION ALL
SELECT user_id, window_start, window_end, txn_count_10m::INT, try_cast(total_amount_10m AS DECIMAL(12,2)),
       unique_merchants_10m::INT, unique_countries_10m::INT
FROM fresh
"""
