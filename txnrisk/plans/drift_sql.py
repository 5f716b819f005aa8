"""DuckDB reference SQL for the drift queries."""

from txnrisk.models.payment_features import PAYMENT_FEATURES
from txnrisk.operators.drift import MONITORED_FEATURES
from txnrisk.plans.ingestion_sql import DECIMAL_PATTERN
from txnrisk.plans.scoring_sql import SERVING_FEATURES, TRAINING_FEATURES
from txnrisk.plans.velocity_sql import NOW, POINT_IN_TIME_SIGNALS

_DRIFT_STATUS = """
    CASE WHEN psi < 0.1 THEN 'STABLE' WHEN psi < 0.2 THEN 'MODERATE DRIFT' WHEN psi >= 0.2 THEN 'MAJOR DRIFT' END
    AS status
"""

_BASELINE_SAMPLES = f"""
SELECT feature_name AS feature, sample_value AS value FROM drift_samples
WHERE feature_name IN {MONITORED_FEATURES} AND isfinite(sample_value)
"""


def _unpivot_sql(
    source_sql: str, features: tuple[str, ...], check_ts_sql: str = "0"
) -> str:
    values_sql = ", ".join(f"{name}::DOUBLE" for name in features)
    return f"SELECT {check_ts_sql} AS check_ts, unnest({list(features)}) AS feature, unnest([{values_sql}]) AS value FROM ({source_sql})"


def _psi_sql(expected_sql: str, actual_sql: str) -> str:
    """Build SQL for the counts, means and PSI per baseline feature and per ``check_ts`` of the actual values."""
    bin_index_sql = "len([edge FOR edge IN range(1, 10) IF value >= low + edge * ((high - low) / 10)])"
    bin_proportions_sql = ", ".join(
        f"coalesce(nullif(count(*) FILTER (bin = {n}), 0) / count(*), 1e-6)"
        for n in range(10)
    )
    return f"""
    WITH expected AS ({expected_sql}), actual AS (FROM ({actual_sql}) WHERE isfinite(value)),
    ranges AS (
        SELECT feature, if(min(value) = max(value), 0.5, 0) AS pad, min(value) - pad AS low, max(value) + pad AS high
        FROM expected GROUP BY feature
    ),
    earlier AS (
        SELECT feature, count(*) AS expected_count, avg(value) AS expected_mean, [{bin_proportions_sql}] AS e
        FROM (SELECT *, {bin_index_sql} AS bin FROM expected JOIN ranges USING (feature)) GROUP BY feature
    ),
    later AS (
        SELECT feature, check_ts, count(*) AS actual_count, avg(value) AS actual_mean, [{bin_proportions_sql}] AS a
        FROM (SELECT *, {bin_index_sql} AS bin FROM actual JOIN ranges USING (feature)) GROUP BY feature, check_ts
    )
    SELECT feature, check_ts, expected_count, coalesce(actual_count, 0) AS actual_count, expected_mean, actual_mean,
           list_sum([(a[n] - e[n]) * ln(a[n] / e[n]) FOR n IN range(1, 11)]) AS psi
    FROM earlier LEFT JOIN later USING (feature)
    """


_LAST_HOUR_SIGNALS = (
    f"SELECT * FROM ({POINT_IN_TIME_SIGNALS}) WHERE event_ts >= {NOW} - INTERVAL 1 HOUR"
)

LAST_HOUR_DRIFT = f"""
SELECT feature, expected_count, actual_count, psi, {_DRIFT_STATUS}, psi > 0.2 AS alert
FROM ({_psi_sql(_BASELINE_SAMPLES, _unpivot_sql(_LAST_HOUR_SIGNALS, MONITORED_FEATURES))})
"""

_SIGNALS_PER_CHECK = f"""
SELECT *, time_bucket(INTERVAL 30 MINUTES, event_ts) + to_minutes(unnest([30, 60])) AS seen_at
FROM ({POINT_IN_TIME_SIGNALS})
"""

DRIFT_SERIES = f"""
SELECT feature, check_ts, actual_count, psi
FROM ({_psi_sql(_BASELINE_SAMPLES, _unpivot_sql(_SIGNALS_PER_CHECK, MONITORED_FEATURES, "seen_at"))}) WHERE actual_count > 0
"""

DRIFT_DASHBOARD = f"""
SELECT feature, max(check_ts) AS last_check_ts, arg_max(psi, check_ts) AS last_psi, max(psi) AS max_psi,
       max(last_psi) OVER () AS current_max_psi
FROM ({DRIFT_SERIES}) GROUP BY feature
"""

DRIFT_EPISODES = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (psi <= 0.2) OVER in_time AS run, lead(check_ts) OVER in_time AS next_check
    FROM ({DRIFT_SERIES}) WINDOW in_time AS (PARTITION BY feature ORDER BY check_ts)
)
SELECT feature, min(check_ts) AS pending_at, pending_at + INTERVAL 5 MINUTES AS fired_at,
       last(next_check ORDER BY check_ts) AS resolved_at, count(*) AS readings, max(psi) AS peak_psi
FROM numbered WHERE psi > 0.2 GROUP BY feature, run
"""

_IMPORTED_AMOUNTS = f"""
SELECT amount_text AS amount FROM (SELECT DISTINCT * FROM payment_imports)
WHERE regexp_full_match(amount_text, '{DECIMAL_PATTERN}')
"""

IMPORTED_AMOUNT_DRIFT = f"""
SELECT expected_count, actual_count, psi, {_DRIFT_STATUS}
FROM ({_psi_sql(_unpivot_sql("FROM payments", ("amount",)), _unpivot_sql(_IMPORTED_AMOUNTS, ("amount",)))})
"""

SERVING_SKEW = f"""
SELECT feature, expected_mean AS training_mean, actual_mean AS serving_mean, psi, {_DRIFT_STATUS}
FROM ({_psi_sql(_unpivot_sql(TRAINING_FEATURES, PAYMENT_FEATURES), _unpivot_sql(SERVING_FEATURES, PAYMENT_FEATURES))})
"""
