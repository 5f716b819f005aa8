"""Explicit schemas for tables and streams. The schemas of the two card tables are inferred from their files."""

PAYMENTS = """
    transaction_id string, user_id string, event_ts timestamp, amount decimal(12,2), merchant_id string,
    merchant_cat string, country string, device_id string, ip_address string, is_fraud smallint
"""

MESSAGES = "msg_offset bigint, msg_partition int, arrived_at timestamp, msg_key binary, msg_value binary"

VELOCITY_STORE = """
    user_id string, window_start timestamp, window_end timestamp, txn_count_10m int,
    total_amount_10m decimal(12,2), unique_merchants_10m int, unique_countries_10m int, created_at timestamp
"""

VELOCITY_WINDOWS = """
    user_id string, window_start timestamp, window_end timestamp, txn_count_10m bigint,
    total_amount_10m double, unique_merchants_10m bigint, unique_countries_10m bigint
"""

HOURLY_STATS = """
    user_id string, bucket timestamp, txn_count bigint, total_amount decimal(22,2), avg_amount double,
    max_amount decimal(12,2), fraud_count bigint
"""

PAYMENT_IMPORTS = """
    line_id bigint, transaction_id string, user_id string, ts_text string, amount_text string,
    merchant_id string, merchant_cat string, country string, device_id string, ip_address string,
    label_text string
"""

SCORE_REQUESTS = """
    request_id bigint, received_at timestamp, remote_addr string, remote_port int, transaction_id string,
    user_id string, ts_text string, amount double, merchant_cat string, country string
"""

SCORE_LOG = """
    log_id bigint, scored_at timestamp, backend string, user_id string, amount decimal(12,2), score double,
    latency_ms double, rule_alert boolean, is_fraud smallint
"""

DRIFT_SAMPLES = "feature_name string, sample_value double"

MODEL_FILES = """
    model_name string, model_version string, base_margin double, feature_names array<string>,
    vocabulary array<string>, onnx_bytes binary
"""

MODEL_NODES = """
    node_id bigint, model_name string, tree_no int, node_depth int, is_leaf boolean, feature_name string,
    threshold double, left_id bigint, right_id bigint, leaf_value double, cover double, gain double
"""

SCHEMAS_BY_TABLE = {
    "payments": PAYMENTS,
    "txn_messages": MESSAGES,
    "velocity_store": VELOCITY_STORE,
    "payment_imports": PAYMENT_IMPORTS,
    "score_requests": SCORE_REQUESTS,
    "score_log": SCORE_LOG,
    "drift_samples": DRIFT_SAMPLES,
    "model_files": MODEL_FILES,
    "model_nodes": MODEL_NODES,
}
