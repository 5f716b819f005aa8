"""DuckDB reference SQL for the wide table queries."""

from txnrisk.models.card_features import CARD_COLUMNS, CARD_FEATURES, CATEGORY_COLUMNS

WIDE_TABLE = "(SELECT * FROM card_txns LEFT JOIN card_identity USING (transaction_id))"

_ROW_COUNT = "(SELECT count(*) FROM card_txns)"
_COLUMN_TYPES = f"(SELECT column_name, lower(column_type) AS kind FROM (DESCRIBE SELECT * FROM {WIDE_TABLE}))"

_NON_NULL_CELLS = f"""(
    SELECT column_name, row_id, label, cell, CASE WHEN kind != 'varchar' THEN cell::DOUBLE END AS number
    FROM (UNPIVOT (SELECT transaction_id AS row_id, is_fraud AS label, COLUMNS(*)::VARCHAR FROM {WIDE_TABLE})
          ON COLUMNS(* EXCLUDE (row_id, label)) INTO NAME column_name VALUE cell)
    JOIN {_COLUMN_TYPES} USING (column_name)
    WHERE kind = 'varchar' OR cell NOT IN ('nan', '-nan')
)"""

COLUMN_PROFILE = f"""
SELECT column_name, count(cell) AS filled_count, count(cell) / nullif({_ROW_COUNT}, 0) AS filled_share,
       avg(number) AS mean, stddev_samp(number) AS stddev, min(number) AS min_value,
       quantile_cont(number, 0.25) AS q25, quantile_cont(number, 0.5) AS q50, quantile_cont(number, 0.75) AS q75,
       max(number) AS max_value
FROM {_COLUMN_TYPES} LEFT JOIN {_NON_NULL_CELLS} USING (column_name) GROUP BY column_name
"""

MISSING_SHARES = f"""
WITH counted AS (
    SELECT column_name, {_ROW_COUNT} AS total, {_ROW_COUNT} - count(cell) AS missing_count
    FROM {_COLUMN_TYPES} LEFT JOIN {_NON_NULL_CELLS} USING (column_name) GROUP BY column_name
)
SELECT column_name, missing_count, missing_count / nullif(total, 0) AS missing_share,
       10 * missing_count > 9 * total AS dropped
FROM counted
"""

LABEL_CORRELATIONS = f"""
SELECT column_name, count(number) AS pair_count,
       CASE WHEN min(number) < max(number) AND min(label) < max(label) THEN corr(number, label) END AS correlation,
       coalesce(abs(correlation) > 0.95, false) AS leaking
FROM {_COLUMN_TYPES} LEFT JOIN {_NON_NULL_CELLS} USING (column_name)
WHERE kind != 'varchar' AND column_name != 'is_fraud' GROUP BY column_name
"""

NARROWEST_TYPES = f"""
WITH ranges AS (
    SELECT column_name, kind, min(CASE WHEN kind = 'bigint' THEN cell::BIGINT END) AS min_value,
           max(CASE WHEN kind = 'bigint' THEN cell::BIGINT END) AS max_value
    FROM {_COLUMN_TYPES} LEFT JOIN {_NON_NULL_CELLS} USING (column_name) WHERE kind != 'varchar' GROUP BY ALL
)
SELECT column_name, kind AS source_type,
       CASE WHEN kind = 'double' THEN 'float'
            WHEN min_value >= -128 AND max_value <= 127 THEN 'tinyint'
            WHEN min_value >= -32768 AND max_value <= 32767 THEN 'smallint'
            WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'int' ELSE 'bigint' END AS target_type,
       min_value, max_value
FROM ranges
"""


def _frequency_encoding_sql(name: str) -> str:
    value_sql = f"CASE WHEN NOT isnan({name}) THEN {name} END"
    return f"(nullif(count({value_sql}) OVER (PARTITION BY {name}), 0) / count({value_sql}) OVER ())::FLOAT AS {name}_freq"


def _ordinal_encoding_sql(name: str) -> str:
    return f"(dense_rank() OVER (ORDER BY coalesce({name}, 'unknown')) - 1)::INT AS {name}_enc"


CARD_FREQUENCIES = f"""
SELECT transaction_id, {", ".join(map(_frequency_encoding_sql, CARD_COLUMNS))}, uid,
       (count(*) OVER (PARTITION BY uid) / count(*) OVER ())::FLOAT AS uid_freq
FROM (SELECT *, coalesce(card1::VARCHAR, 'nan') || '_' || coalesce(addr1::VARCHAR, 'nan') AS uid FROM card_txns)
"""

DEVICE_BRANDS = f"""
WITH branded AS (
    SELECT transaction_id,
           coalesce([brand FOR brand IN ['samsung', 'iphone', 'huawei', 'xiaomi', 'lg', 'motorola', 'sony', 'htc']
                     IF contains(lower(device_info), brand)][-1], 'other') AS device_brand
    FROM {WIDE_TABLE}
)
SELECT *, (count(*) OVER (PARTITION BY device_brand) / count(*) OVER ())::FLOAT AS device_brand_freq FROM branded
"""

CATEGORY_CODES = f"SELECT transaction_id, {', '.join(map(_ordinal_encoding_sql, CATEGORY_COLUMNS))} FROM card_txns"

_DROPPED_COLUMNS = f"""(
    SELECT coalesce(list(column_name), []) FROM ({MISSING_SHARES}) LEFT JOIN ({LABEL_CORRELATIONS}) USING (column_name)
    WHERE dropped OR leaking
)"""

_FEATURE_SOURCES = {
    "log_amount": ["transaction_amt"],
    **{f"{name}_freq": [name] for name in CARD_COLUMNS},
    **dict.fromkeys(("uid", "uid_freq"), ["card1", "addr1"]),
    **dict.fromkeys(
        ("hour", "day_of_week", "is_weekend", "is_night"), ["transaction_dt"]
    ),
    **dict.fromkeys(("device_brand", "device_brand_freq"), ["device_info"]),
    **{f"{name}_enc": [name] for name in CATEGORY_COLUMNS},
}


def _null_if_dropped_sql(name: str) -> str:
    return f'CASE WHEN NOT list_has_any(dropped, {_FEATURE_SOURCES[name]}) THEN "{name}" END AS "{name}"'


def _vector_element_sql(name: str) -> str:
    imputed_sql = f'if(isnan("{name}"), 0, coalesce("{name}", 0))::FLOAT'
    return f"if(list_has_any(dropped, {_FEATURE_SOURCES.get(name, [name])}), [], [{imputed_sql}])"


_DERIVED_FEATURES = f"""(
    SELECT *, {_DROPPED_COLUMNS} AS dropped,
           (CASE WHEN transaction_amt > -1 THEN ln(1 + transaction_amt) END)::FLOAT AS log_amount,
           ((floor(transaction_dt / 3600) % 24 + 24) % 24)::INT AS hour,
           ((floor(transaction_dt / 86400) % 7 + 7) % 7)::INT AS day_of_week,
           (day_of_week >= 5)::INT AS is_weekend, (hour >= 22 OR hour <= 6)::INT AS is_night
    FROM card_txns JOIN ({CARD_FREQUENCIES}) USING (transaction_id) JOIN ({DEVICE_BRANDS}) USING (transaction_id)
    JOIN ({CATEGORY_CODES}) USING (transaction_id)
)"""

PREPARED_FEATURES = f"""
SELECT transaction_id, is_fraud::INT AS is_fraud, {", ".join(map(_null_if_dropped_sql, _FEATURE_SOURCES))} FROM {_DERIVED_FEATURES}
"""

FEATURE_VECTORS = f"""
SELECT transaction_id, is_fraud::INT AS is_fraud, flatten([{", ".join(map(_vector_element_sql, CARD_FEATURES))}]) AS features
FROM {_DERIVED_FEATURES}
"""
