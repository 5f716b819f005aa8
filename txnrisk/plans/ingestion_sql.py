"""DuckDB reference SQL for the ingestion queries."""

from txnrisk.operators.messages import WIRE_FIELDS

DATETIME_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"

_WIRE_TIMESTAMP_PATTERN = (
    DATETIME_PATTERN + r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}([0-9]{2})?)"
)
_TEXT_FIELDS = [name for name in WIRE_FIELDS if name not in ("amount", "is_fraud")]
_PAYMENT_COLUMNS = """
    transaction_id, user_id, event_ts, amount, merchant_id, merchant_cat, country, device_id, ip_address, is_fraud
"""

_DECODED_MESSAGES = """
SELECT *, CASE WHEN json_valid(text) THEN text END AS body
FROM (SELECT *, try(decode(msg_value)) AS text FROM txn_messages)
"""

_PARSED_MESSAGES = f"""
WITH fields AS (
    SELECT msg_partition, msg_offset, arrived_at,
           {", ".join(f"json_extract_string(body, '$.{name}') AS {name}" for name in _TEXT_FIELDS)},
           CASE WHEN json_type(body, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                     AND isfinite(try_cast(json_extract_string(body, '$.amount') AS DOUBLE))
                THEN json_extract_string(body, '$.amount')::DOUBLE END AS amount,
           CASE WHEN json_type(body, '$.is_fraud') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(json_extract_string(body, '$.is_fraud') AS INT) END AS is_fraud
    FROM ({_DECODED_MESSAGES})
)
SELECT *, CASE WHEN regexp_full_match("timestamp", '{_WIRE_TIMESTAMP_PATTERN}')
               THEN try_cast("timestamp" AS TIMESTAMPTZ) END AS event_ts,
       transaction_id IS NOT NULL AS is_valid_json,
       {" AND ".join(f'"{name}" IS NOT NULL' for name in WIRE_FIELDS)} AS has_required_fields,
       event_ts IS NOT NULL AS has_valid_event_ts
FROM fields
"""

CLASSIFIED_EVENTS = f"""
SELECT msg_partition, msg_offset, transaction_id, user_id, amount, event_ts,
       is_valid_json, has_required_fields, has_valid_event_ts
FROM ({_PARSED_MESSAGES})
"""

VALID_EVENTS = f"""
SELECT msg_partition, msg_offset, {_PAYMENT_COLUMNS} FROM ({_PARSED_MESSAGES}) WHERE has_required_fields AND has_valid_event_ts
"""

QUARANTINED_MESSAGES = f"""
WITH judged AS (
    SELECT *, [name FOR name IN {sorted(WIRE_FIELDS)} IF NOT list_contains(json_keys(body), name)] AS absent,
           CASE WHEN msg_value IS NULL THEN 'empty'
                WHEN text IS NULL THEN 'not_utf8'
                WHEN body IS NULL THEN 'not_json'
                WHEN json_type(body) != 'OBJECT' THEN 'not_object'
                WHEN len(absent) > 0 THEN 'missing_fields' END AS reason
    FROM ({_DECODED_MESSAGES})
)
SELECT msg_partition, msg_offset, reason,
       CASE WHEN reason = 'missing_fields' THEN array_to_string(absent, ', ') END AS missing_fields
FROM judged WHERE reason IS NOT NULL
"""

QUALITY_PER_MINUTE = f"""
WITH classed AS (
    SELECT *, CASE WHEN NOT is_valid_json THEN 'invalid_json' WHEN NOT has_required_fields THEN 'incomplete'
                   WHEN NOT has_valid_event_ts THEN 'bad_time' ELSE 'valid' END AS class
    FROM ({_PARSED_MESSAGES})
)
SELECT time_bucket(INTERVAL 1 MINUTE, arrived_at) AS minute_start, count(*) AS messages,
       count(*) FILTER (class = 'invalid_json') AS invalid_json, count(*) FILTER (class = 'incomplete') AS incomplete,
       count(*) FILTER (class = 'bad_time') AS bad_time, count(*) FILTER (class = 'valid') AS valid,
       count(*) FILTER (class = 'valid' AND arrived_at > event_ts + INTERVAL 2 MINUTES) AS late
FROM classed GROUP BY 1
"""

_DEDUPLICATED_EVENTS = f"""
WITH converted AS (
    SELECT * REPLACE (try_cast(amount::VARCHAR AS DECIMAL(12,2)) AS amount, try_cast(is_fraud AS SMALLINT) AS is_fraud)
    FROM ({_PARSED_MESSAGES}) WHERE has_required_fields AND has_valid_event_ts
)
SELECT * FROM converted WHERE amount IS NOT NULL AND is_fraud IS NOT NULL AND length(country) <= 2
QUALIFY row_number() OVER (PARTITION BY transaction_id, event_ts ORDER BY arrived_at, msg_partition, msg_offset) = 1
"""

PAYMENTS_WITH_STREAMED_EVENTS = f"""
SELECT {_PAYMENT_COLUMNS} FROM payments
UNION ALL
SELECT {_PAYMENT_COLUMNS} FROM ({_DEDUPLICATED_EVENTS}) ANTI JOIN payments USING (transaction_id, event_ts)
"""

IMPORT_LINE_STATUSES = f"""
WITH converted AS (
    SELECT *,
           CASE WHEN regexp_full_match(ts_text, '{_WIRE_TIMESTAMP_PATTERN}') THEN try_cast(ts_text AS TIMESTAMPTZ) END AS event_ts,
           CASE WHEN regexp_full_match(amount_text, '{DECIMAL_PATTERN}')
                THEN try_cast(amount_text AS DECIMAL(12,2)) END AS amount
    FROM (SELECT DISTINCT * FROM payment_imports)
),
passing AS (
    SELECT line_id, event_ts, amount, coalesce(label_text, '0')::SMALLINT AS is_fraud,
           transaction_id IS NOT NULL AND (
               line_id > min(line_id) OVER (PARTITION BY transaction_id, event_ts)
               OR EXISTS (FROM payments p WHERE p.transaction_id = c.transaction_id AND p.event_ts = c.event_ts)
           ) AS repeats
    FROM converted c
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL AND amount IS NOT NULL
      AND coalesce(length(country), 0) <= 2 AND coalesce(label_text, '0') IN ('0', '1')
)
SELECT line_id, CASE WHEN repeats THEN 'duplicate' WHEN NOT repeats THEN 'inserted' ELSE 'rejected' END AS outcome,
       event_ts, amount, is_fraud
FROM (SELECT line_id FROM converted) LEFT JOIN passing USING (line_id)
"""

HOURLY_CHUNKS = """
SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AS chunk_start, count(*) AS row_count,
       count(DISTINCT user_id) AS user_count, sum(amount)::DECIMAL(22,2) AS total_amount,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       count(*) FILTER (event_ts >= (SELECT max(event_ts) FROM payments) - INTERVAL 25 HOURS) AS recent_rows
FROM payments GROUP BY 1
"""

LOADED_HOURS = f"""
WITH earlier AS (
    SELECT transaction_id, user_id, event_ts, amount, is_fraud, 'stored' AS origin FROM payments
    UNION ALL
    SELECT transaction_id, user_id, event_ts, amount, is_fraud, 'file'
    FROM ({IMPORT_LINE_STATUSES}) JOIN (SELECT DISTINCT * FROM payment_imports) USING (line_id) WHERE outcome = 'inserted'
),
loaded AS (
    FROM earlier
    UNION ALL
    SELECT transaction_id, user_id, event_ts, amount, is_fraud, 'topic'
    FROM ({_DEDUPLICATED_EVENTS}) ANTI JOIN earlier USING (transaction_id, event_ts)
)
SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AS chunk_start, count(*) AS row_count,
       count(*) FILTER (origin = 'file') AS file_rows, count(*) FILTER (origin = 'topic') AS topic_rows,
       count(DISTINCT user_id) AS user_count, sum(amount)::DECIMAL(22,2) AS total_amount,
       count(*) FILTER (is_fraud = 1) AS fraud_count,
       count(*) FILTER (event_ts >= (SELECT max(event_ts) FROM loaded) - INTERVAL 25 HOURS) AS recent_rows
FROM loaded GROUP BY 1
"""
