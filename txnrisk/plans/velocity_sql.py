"""DuckDB reference SQL for the user behaviour queries."""

NOW = "(SELECT max(event_ts) FROM payments)"

_UTC_DAY = "(event_ts AT TIME ZONE 'UTC')::DATE"
_LAST_25_HOURS = f"(SELECT * FROM payments WHERE event_ts >= {NOW} - INTERVAL 25 HOURS)"

RECENT_ACTIVITY = f"""
SELECT user_id, count(*) AS txn_count_10m, sum(amount)::DECIMAL(22,2) AS total_amount_10m,
       avg(amount) AS avg_amount_10m, max(amount) AS max_amount_10m,
       count(DISTINCT merchant_id) AS unique_merchants_10m, count(DISTINCT country) AS unique_countries_10m,
       count(DISTINCT device_id) AS unique_devices_10m
FROM payments WHERE event_ts >= {NOW} - INTERVAL 10 MINUTES GROUP BY user_id
"""

DAILY_STATS = f"""
SELECT user_id, {_UTC_DAY} AS day, count(*) AS daily_count, sum(amount)::DECIMAL(22,2) AS daily_amount
FROM payments GROUP BY ALL
"""

HOURLY_STATS = """
SELECT user_id, time_bucket(INTERVAL 1 HOUR, event_ts) AS bucket, count(*) AS txn_count,
       sum(amount)::DECIMAL(22,2) AS total_amount, avg(amount) AS avg_amount, max(amount) AS max_amount,
       count(*) FILTER (is_fraud = 1) AS fraud_count
FROM payments GROUP BY ALL
"""

_DAILY_HISTORY = f"""
SELECT user_id, {_UTC_DAY} AS day, count(*) AS payments, sum(amount) AS total FROM payments
WHERE event_ts BETWEEN {NOW} - INTERVAL 720 HOURS AND {NOW} - INTERVAL 1 HOUR GROUP BY ALL
"""

_BASELINE_AGGREGATES = """
    avg(payments) AS avg_daily_txn_count, stddev_samp(payments) AS std_daily_txn_count,
    avg(total) AS avg_daily_amount, quantile_cont(total::DOUBLE, 0.95) AS p95_daily_amount
"""

HISTORICAL_BASELINE = (
    f"SELECT user_id, {_BASELINE_AGGREGATES} FROM ({_DAILY_HISTORY}) GROUP BY user_id"
)

BASELINE_PER_REQUEST = f"""
WITH days AS (
    SELECT request_id, {_UTC_DAY} AS day, count(*) AS payments, sum(p.amount) AS total
    FROM score_requests r JOIN payments p ON p.user_id = r.user_id
     AND event_ts BETWEEN received_at - INTERVAL 720 HOURS AND received_at - INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT request_id, user_id, count(day) > 0 AS found, {_BASELINE_AGGREGATES}
FROM score_requests LEFT JOIN days USING (request_id) GROUP BY request_id, user_id
"""

_BURST_FLAGS = """
    (txn_count_10m * 144 * days > 10 * payments)::INT AS high_velocity_flag,
    (nullif(sign(total), 0) * sign(total_amount_10m * days::INT - 5 * total) > 0)::INT AS amount_spike_flag
"""

VELOCITY_SIGNALS = f"""
WITH history AS (
    SELECT user_id, count(*) AS days, sum(payments) AS payments, sum(total) AS total FROM ({_DAILY_HISTORY}) GROUP BY 1
)
SELECT user_id, txn_count_10m, total_amount_10m, unique_merchants_10m, unique_countries_10m,
       payments / days AS avg_daily_txn_count, total::DOUBLE / days AS avg_daily_amount,
       txn_count_10m * 144 / avg_daily_txn_count AS velocity_ratio,
       total_amount_10m::DOUBLE / nullif(avg_daily_amount, 0) AS amount_spike_ratio,
       {_BURST_FLAGS}
FROM ({RECENT_ACTIVITY}) LEFT JOIN history USING (user_id)
"""

ROLLING_COUNTS = f"""
SELECT transaction_id, event_ts, user_id,
       count(*) OVER (in_time RANGE INTERVAL 1 HOUR PRECEDING) AS txn_count_1h,
       count(*) OVER (in_time RANGE INTERVAL 24 HOURS PRECEDING) AS txn_count_24h
FROM {_LAST_25_HOURS} WINDOW in_time AS (PARTITION BY user_id ORDER BY event_ts)
"""

AMOUNT_ZSCORES = f"""
SELECT transaction_id, event_ts, user_id, amount,
       CASE WHEN min(amount) OVER own < max(amount) OVER own
            THEN (amount::DOUBLE - avg(amount) OVER own) / stddev_samp(amount) OVER own END AS amount_zscore
FROM {_LAST_25_HOURS} WINDOW own AS (PARTITION BY user_id)
"""

SECONDS_SINCE_LAST = f"""
SELECT transaction_id, event_ts, user_id,
       (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER in_time)) / 1e6 AS seconds_since_last
FROM {_LAST_25_HOURS} WINDOW in_time AS (PARTITION BY user_id ORDER BY event_ts, transaction_id)
"""

_TRAILING_METRICS = f"""(
    SELECT transaction_id, event_ts, user_id, amount, is_fraud,
           count(*) OVER recent AS txn_count_10m, (sum(amount) OVER recent)::DECIMAL(22,2) AS total_amount_10m,
           count(DISTINCT merchant_id) OVER recent AS unique_merchants_10m,
           count(DISTINCT country) OVER recent AS unique_countries_10m, count(*) OVER last_hour AS txn_count_1h,
           count(*) OVER history AS payments, sum(amount) OVER history AS total,
           nullif(count(DISTINCT {_UTC_DAY}) OVER history, 0) AS days
    FROM payments
    WINDOW recent AS (PARTITION BY user_id ORDER BY event_ts RANGE INTERVAL 10 MINUTES PRECEDING),
           last_hour AS (PARTITION BY user_id ORDER BY event_ts RANGE INTERVAL 1 HOUR PRECEDING),
           history AS (PARTITION BY user_id ORDER BY event_ts
                       RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING)
)"""

POINT_IN_TIME_SIGNALS = f"""
SELECT * EXCLUDE (is_fraud, payments, total, days), txn_count_10m * 144 / (payments / days) AS velocity_ratio,
       total_amount_10m::DOUBLE / (nullif(total, 0)::DOUBLE / days) AS amount_spike_ratio
FROM {_TRAILING_METRICS}
"""

FLAG_BACKTEST = f"""
WITH flags AS (
    SELECT is_fraud = 1 AS fraud, unnest(['high_velocity_flag', 'amount_spike_flag']) AS flag,
           unnest([high_velocity_flag, amount_spike_flag]) = 1 AS raised
    FROM (SELECT is_fraud, {_BURST_FLAGS} FROM {_TRAILING_METRICS}) WHERE is_fraud IS NOT NULL
)
SELECT flag, count(*) FILTER (raised) AS flagged, count(*) FILTER (raised AND fraud) AS caught,
       flagged / count(*) AS flagged_share, caught / nullif(flagged, 0) AS precision,
       caught / nullif(count(*) FILTER (fraud), 0) AS recall
FROM flags GROUP BY flag
"""
