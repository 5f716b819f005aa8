"""DuckDB reference SQL for the monitoring queries."""

_LABELLED_SCORES = (
    "(SELECT * FROM score_log WHERE score IS NOT NULL AND is_fraud IS NOT NULL)"
)

_WINDOWED_SCORES = """(
    SELECT *, time_bucket(INTERVAL 15 SECONDS, scored_at) + to_seconds(15 * unnest(range(1, 21))) AS window_end
    FROM score_log
)"""

_TRAFFIC_AGGREGATES = "count(*) AS requests, count(*) FILTER (score > 0.7) AS alerts"


def average_precision_sql(scores_sql: str) -> str:
    """Build a subquery for average precision: the mean of the precision at each fraud row's score."""
    return f"""(
        SELECT avg(precision) FILTER (is_fraud = 1)
        FROM (SELECT is_fraud, avg(is_fraud) OVER (ORDER BY score DESC) AS precision FROM {scores_sql})
    )"""


AVERAGE_PRECISION = f"""
SELECT count(*) AS row_count, count(*) FILTER (is_fraud = 1) AS fraud_count,
       {average_precision_sql(_LABELLED_SCORES)} AS average_precision
FROM {_LABELLED_SCORES}
"""

PRECISION_RECALL_CURVE = f"""
WITH flagged AS (
    SELECT DISTINCT dense_rank() OVER downwards AS cutoff_rank, score AS cutoff,
           count(*) FILTER (is_fraud = 1) OVER downwards AS true_positives,
           count(*) FILTER (is_fraud = 0) OVER downwards AS false_positives
    FROM {_LABELLED_SCORES} WINDOW downwards AS (ORDER BY score DESC)
)
SELECT *, true_positives / (true_positives + false_positives) AS precision,
       true_positives / nullif(max(true_positives) OVER (), 0) AS recall,
       10 * true_positives - false_positives AS net_benefit
FROM flagged
"""

CUTOFF_CHOICES = f"""
WITH best AS (SELECT cutoff FROM ({PRECISION_RECALL_CURVE}) ORDER BY net_benefit DESC, cutoff DESC LIMIT 1),
tried AS (
    SELECT *, unnest(['operating', 'best']) AS choice, unnest([0.15::DOUBLE, (FROM best)]) AS cutoff FROM {_LABELLED_SCORES}
)
SELECT choice, cutoff, count(*) FILTER (score >= cutoff AND is_fraud = 1) AS true_positives,
       count(*) FILTER (score >= cutoff AND is_fraud = 0) AS false_positives,
       count(*) FILTER (score < cutoff AND is_fraud = 1) AS false_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall,
       10 * true_positives - false_positives AS net_benefit
FROM tried GROUP BY choice, cutoff
"""

BUSINESS_IMPACT = f"""
WITH decisions AS (
    SELECT amount, is_fraud = 1 AS fraud, unnest(['rules', 'model']) AS system,
           unnest([rule_alert, score >= 0.15]) AS flagged
    FROM {_LABELLED_SCORES} WHERE rule_alert IS NOT NULL
),
totals AS (
    SELECT system, coalesce(sum(amount) FILTER (fraud), 0)::DECIMAL(22,2) AS exposure,
           count(*) FILTER (fraud AND flagged) AS caught, count(*) FILTER (fraud AND NOT flagged) AS missed,
           count(*) FILTER (flagged AND NOT fraud) AS false_positives,
           coalesce(sum(amount) FILTER (fraud AND flagged), 0)::DECIMAL(22,2) AS money_saved,
           coalesce(sum(amount) FILTER (fraud AND NOT flagged), 0)::DECIMAL(22,2) AS money_lost
    FROM (VALUES ('rules'), ('model')) systems(system) LEFT JOIN decisions USING (system) GROUP BY system
)
SELECT *, (money_saved - (SELECT money_saved FROM totals WHERE system = 'rules'))::DECIMAL(22,2) AS net_savings,
       (SELECT false_positives FROM totals WHERE system = 'rules') - false_positives AS false_positive_reduction
FROM totals
"""

BACKEND_COMPARISON = f"""
WITH ranked AS (SELECT *, avg(is_fraud) OVER (PARTITION BY backend ORDER BY score DESC) AS precision FROM {_LABELLED_SCORES}),
quality AS (SELECT backend, avg(precision) AS average_precision FROM ranked WHERE is_fraud = 1 GROUP BY backend),
service AS (
    SELECT backend, {_TRAFFIC_AGGREGATES}, 100 * alerts / requests AS alert_rate_pct,
           quantile_cont(latency_ms, 0.99) AS p99_latency_ms
    FROM score_log WHERE backend IS NOT NULL GROUP BY backend
)
SELECT * FROM service LEFT JOIN quality USING (backend)
"""

TRAFFIC_PER_MINUTE = f"""
SELECT *, requests / 60 AS requests_per_second, alerts / 60 AS alerts_per_second,
       (sum(requests) OVER so_far)::BIGINT AS requests_total, (sum(alerts) OVER so_far)::BIGINT AS alerts_total
FROM (SELECT time_bucket(INTERVAL 1 MINUTE, scored_at) AS minute_start, {_TRAFFIC_AGGREGATES} FROM score_log GROUP BY 1)
WINDOW so_far AS (ORDER BY minute_start)
"""

ALERT_RATES = f"""
SELECT window_end, {_TRAFFIC_AGGREGATES}, 100 * alerts / requests AS alert_rate_pct FROM {_WINDOWED_SCORES} GROUP BY window_end
"""

SCORE_HISTOGRAM = f"""
SELECT window_end, bucket, bucket / 10 AS upper_bound, count(*) FILTER (score <= bucket / 10) AS cumulative_count,
       cumulative_count / 300 AS per_second
FROM (SELECT window_end, score, unnest(range(1, 11))::INT AS bucket FROM {_WINDOWED_SCORES} WHERE score IS NOT NULL)
GROUP BY window_end, bucket
"""


def _histogram_percentile_sql(percent: int) -> str:
    estimate = f"if(upper IS NULL, 100, lower + (upper - lower) * ({percent} * total / 100 - earlier) / own)"
    return f"first({estimate} ORDER BY lower) FILTER (100 * (earlier + own) >= {percent} * total) AS p{percent}_ms"


BUCKETED_LATENCY = f"""
WITH buckets AS (
    SELECT window_end, coalesce([bound FOR bound IN bounds IF bound < latency_ms][-1], 0) AS lower,
           [bound FOR bound IN bounds IF bound >= latency_ms][1] AS upper, count(*) AS own
    FROM (SELECT *, [5, 10, 15, 20, 25, 30, 50, 100] AS bounds FROM {_WINDOWED_SCORES})
    WHERE latency_ms IS NOT NULL GROUP BY ALL
),
cumulated AS (
    SELECT *, sum(own) OVER (PARTITION BY window_end) AS total,
           sum(own) OVER (PARTITION BY window_end ORDER BY lower) - own AS earlier
    FROM buckets
)
SELECT window_end, sum(own)::BIGINT AS latency_count, {", ".join(map(_histogram_percentile_sql, (50, 95, 99)))}
FROM cumulated GROUP BY window_end
"""

ROLLING_PRECISION = """
SELECT window_end, count(*) FILTER (score > 0.7) AS alerts, count(is_fraud) FILTER (score > 0.7) AS labelled_alerts,
       count(*) FILTER (score > 0.7 AND is_fraud = 1) AS true_alerts,
       true_alerts / nullif(labelled_alerts, 0) AS precision
FROM (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, scored_at) + to_minutes(unnest(range(1, 61))) AS window_end FROM score_log
)
GROUP BY window_end
"""

FIRED_ALERTS = f"""
WITH breaches AS (
    SELECT 'HighInferenceLatency' AS alert_name, 'warning' AS severity, INTERVAL 2 MINUTES AS hold, window_end
    FROM {_WINDOWED_SCORES} GROUP BY window_end HAVING 100 * count(*) FILTER (latency_ms > 20) > count(latency_ms)
    UNION ALL
    SELECT 'FraudRateSpike', 'critical', INTERVAL 3 MINUTES, window_end
    FROM {_WINDOWED_SCORES} GROUP BY window_end HAVING 20 * count(*) FILTER (score > 0.7) > count(*)
),
runs AS (
    SELECT *, epoch(window_end) - 15 * row_number() OVER (PARTITION BY alert_name ORDER BY window_end) AS run
    FROM breaches
)
SELECT alert_name, severity, min(window_end) AS pending_at, pending_at + hold AS fired_at,
       max(window_end) + INTERVAL 15 SECONDS AS resolved_at
FROM runs GROUP BY alert_name, severity, hold, run HAVING max(window_end) >= fired_at
"""
