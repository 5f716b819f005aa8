"""Row-level feature definitions shared by training and scoring."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat_ws,
    expr,
    floor,
    lit,
    log1p,
    lower,
    pmod,
    weekday,
    when,
)

from txnrisk.functions.numbers import to_indicator, floor_div, format_plain_decimal

MICRO_AMOUNT_THRESHOLD = 10
NIGHT_FIRST_HOUR = 22
NIGHT_LAST_HOUR = 6
FIRST_WEEKEND_DAY = 5

# Brands matched against the device string. If several match, the last one in this list takes precedence.
DEVICE_BRANDS = (
    "samsung",
    "iphone",
    "huawei",
    "xiaomi",
    "lg",
    "motorola",
    "sony",
    "htc",
)


def amount_features(amount: Column) -> dict[str, Column]:
    """Return the log amount and flags for the round and micro amounts typical of card testing."""
    return {
        "log_amount": log1p(amount),
        "amount_rounded": to_indicator(amount % 1 == 0),
        "is_micro_txn": to_indicator(amount < MICRO_AMOUNT_THRESHOLD),
    }


def _off_hours_features(hour: Column, day_of_week: Column) -> dict[str, Column]:
    return {
        "is_weekend": to_indicator(day_of_week >= FIRST_WEEKEND_DAY),
        "is_night": to_indicator(
            (hour >= NIGHT_FIRST_HOUR) | (hour <= NIGHT_LAST_HOUR)
        ),
    }


def calendar_features(timestamp_ntz: Column) -> dict[str, Column]:
    """Return the hour, day of week (Monday is 0), and weekend and night flags of a ``timestamp_ntz``."""
    hour = F.hour(timestamp_ntz)
    day_of_week = weekday(timestamp_ntz)
    return {
        "hour_of_day": hour,
        "day_of_week": day_of_week,
        **_off_hours_features(hour, day_of_week),
    }


def relative_time_features(elapsed_seconds: Column) -> dict[str, Column]:
    """Return the hour, day of week, and weekend and night flags for seconds since an unknown reference time."""
    whole_seconds = floor(elapsed_seconds)
    hour = pmod(floor_div(whole_seconds, 3600), lit(24)).cast("int")
    day_of_week = pmod(floor_div(whole_seconds, 86400), lit(7)).cast("int")
    return {
        "hour": hour,
        "day_of_week": day_of_week,
        **_off_hours_features(hour, day_of_week),
    }


def encode_category(value: Column, vocabulary: Sequence[str], fallback: str) -> Column:
    """Encode a category as its vocabulary index; null and unknown values map to the index of ``fallback``."""
    position = array_position(lit(list(vocabulary)), value)
    return (
        when(position > 0, position - 1)
        .otherwise(vocabulary.index(fallback))
        .cast("int")
    )


def card_address_id(card: Column, address: Column) -> Column:
    """Build a proxy cardholder ID such as ``1000_100.0``, using ``nan`` for a missing card or address."""
    parts = (card.try_cast("bigint").cast("string"), format_plain_decimal(address))
    return concat_ws("_", *(coalesce(part, lit("nan")) for part in parts))


def device_brand(device_text: Column) -> Column:
    """Extract the device brand by case-insensitive substring match, defaulting to ``other``."""
    lowercase_text = lower(device_text)
    matches = (
        when(lowercase_text.contains(brand), brand) for brand in reversed(DEVICE_BRANDS)
    )
    return coalesce(*matches, lit("other"))


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def feature_vector(feature_names: Sequence[str]) -> Column:
    """Assemble the given columns into a float32 array, replacing null and NaN with 0."""
    element_exprs = (
        f"coalesce(nanvl(float({quoted(name)}), 0F), 0F)" for name in feature_names
    )
    return expr(f"array({', '.join(element_exprs)})")
