"""The payment model's 16 features, computed from historical payments or from scoring requests."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from txnrisk.functions.clock import parse_request_clock, to_utc_ntz
from txnrisk.functions.features import (
    amount_features,
    calendar_features,
    quoted,
    encode_category,
)
from txnrisk.functions.numbers import finite
from txnrisk.operators.encoding import Encoder
from txnrisk.operators.sampling import fraud_label
from txnrisk.operators.velocity import with_point_in_time_signals

# Feature names and SQL types, in model input order.
_FEATURE_TYPES = {
    "log_amount": "double",
    "amount_rounded": "int",
    "is_micro_txn": "int",
    "hour_of_day": "int",
    "day_of_week": "int",
    "is_weekend": "int",
    "is_night": "int",
    "merchant_cat_enc": "int",
    "country_enc": "int",
    "txn_count_10m": "bigint",
    "total_amount_10m": "double",
    "velocity_ratio": "double",
    "amount_spike_ratio": "double",
    "unique_merchants_10m": "bigint",
    "unique_countries_10m": "bigint",
    "txn_count_1h": "bigint",
}
PAYMENT_FEATURES = tuple(_FEATURE_TYPES)

# Fallback values for a null or out-of-vocabulary merchant category or country.
FALLBACK_CATEGORIES = {"merchant_cat": "unknown", "country": "XX"}

Vocabulary = Sequence[str] | Encoder

_REQUEST_FIELDS = (
    "transaction_id",
    "user_id",
    "ts_text",
    "amount",
    "merchant_cat",
    "country",
)


def _with_category_codes(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    encodings = {
        f"{name}_enc": (name, fallback)
        for name, fallback in FALLBACK_CATEGORIES.items()
    }
    if isinstance(vocabulary, Encoder):
        return vocabulary.transform(df.drop(*encodings))
    return df.withColumns(
        {
            output_name: encode_category(col(name), vocabulary, fallback)
            for output_name, (name, fallback) in encodings.items()
        }
    )


def _with_features(
    df: DataFrame, timestamp: Column, extra_columns: Mapping[str, Column]
) -> DataFrame:
    """Append the 16 feature columns in model order, filling null, undefined or missing features with 0."""
    df = df.withColumns(
        {
            **amount_features(col("amount")),
            **calendar_features(timestamp),
            **extra_columns,
        }
    )
    feature_exprs = (
        f"CAST(coalesce({name if name in df.columns else 'NULL'}, 0) AS {data_type}) AS {name}"
        for name, data_type in _FEATURE_TYPES.items()
    )
    return df.selectExpr(
        *(quoted(name) for name in df.columns if name not in _FEATURE_TYPES),
        *feature_exprs,
    )


def build_training_features(
    payments_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Add a binary label and point-in-time features to each payment."""
    signals_df = _with_category_codes(
        with_point_in_time_signals(payments_df), vocabulary
    )
    return _with_features(
        signals_df, to_utc_ntz("event_ts"), {"is_fraud": fraud_label()}
    )


def build_features_from_export(
    export_df: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Add the label and features to exported training rows, which lack both ratios and the hourly count."""
    return _with_features(
        _with_category_codes(export_df, vocabulary),
        to_utc_ntz("event_ts"),
        {"is_fraud": fraud_label()},
    )


def _request_validation_error() -> Column:
    """Return the validation error code for a request, or null if it is valid."""
    return (
        when(
            expr(" OR ".join(f"{name} IS NULL" for name in _REQUEST_FIELDS)),
            "missing_field",
        )
        .when(finite(col("amount")).isNull(), "bad_amount")
        .when(parse_request_clock(col("ts_text")).isNull(), "bad_time")
    )


def filter_valid_requests(requests_df: DataFrame) -> DataFrame:
    """Return the requests that pass validation."""
    return requests_df.where(_request_validation_error().isNull())


def invalid_requests(requests_df: DataFrame) -> DataFrame:
    """Return the requests that fail validation, with the error code in ``fault``."""
    return requests_df.withColumn("fault", _request_validation_error()).where(
        col("fault").isNotNull()
    )


def build_serving_features(requests_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute features for valid requests that are already joined to a stored velocity window.

    A window covers only ten minutes, so both ratios default to 1 and the hourly count to the ten-minute count.
    """
    default_features = {
        "velocity_ratio": lit(1.0),
        "amount_spike_ratio": lit(1.0),
        "txn_count_1h": col("txn_count_10m"),
    }
    return _with_features(
        _with_category_codes(requests_df, vocabulary),
        parse_request_clock(col("ts_text")),
        default_features,
    )
