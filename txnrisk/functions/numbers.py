"""Numeric column expressions that preserve precision and tolerate invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    exp,
    floor,
    get,
    lit,
    pmod,
    size,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

_PLAIN_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_FULL_PRECISION_FORMAT = "0.0" + "#" * 339
_DOUBLE_STEPS = 2**53


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def to_indicator(condition: Column) -> Column:
    """Cast a boolean condition to 1 or 0, preserving nulls."""
    return condition.cast("int")


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-margin))


def parse_plain_number(text: Column, data_type: str) -> Column:
    """Parse a string such as ``-12.50``; whitespace, exponents, separators and overflow yield null."""
    return when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast(data_type))


def format_plain_decimal(value: Column) -> Column:
    """Format a double in fixed-point notation with at least one decimal place; null if missing or non-finite.

    Casting is much faster than ``format_number``, but uses scientific notation outside 0.001 to 10,000,000.
    """
    number = finite(value.cast("double"))
    formatted = call_function("format_number", number, lit(_FULL_PRECISION_FORMAT))
    return when(
        (F.abs(number) >= 1e-3) & (F.abs(number) < 1e7), number.cast("string")
    ).otherwise(formatted)


def seeded_hash(seed: int, salt: str, *columns: Column | str) -> Column:
    """Return a deterministic pseudo-random 64-bit hash of the columns, stable across task retries.

    ``salt`` keeps hashes with the same seed and columns independent of each other.
    """
    return xxhash64(lit(seed), lit(salt), *columns)


def hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash uniformly onto [0, 1)."""
    return pmod(hash_value, lit(_DOUBLE_STEPS)) / float(_DOUBLE_STEPS)


def interpolate(lower: Column, upper: Column, position: Column) -> Column:
    """Linearly interpolate at a fractional position, given the values at its floor and ceiling."""
    return lower + (upper - lower) * (position - floor(position))


def array_mean(values: Column) -> Column:
    """Return the mean of a numeric array, or null if it is empty."""
    return try_divide(
        aggregate(values, lit(0.0), lambda acc, value: acc + value), size(values)
    )


def array_stddev(values: Column, mean: Column) -> Column:
    """Return the sample standard deviation of an array given its mean, or null for fewer than two values."""
    sum_of_squares = aggregate(
        values, lit(0.0), lambda acc, value: acc + (value - mean) * (value - mean)
    )
    return when(size(values) > 1, sqrt(sum_of_squares / (size(values) - 1)))


def array_quantile(sorted_values: Column, quantile: float) -> Column:
    """Return the linearly interpolated quantile of a sorted array, or null if it is empty."""
    position = (size(sorted_values) - 1) * lit(quantile)
    lower, upper = (
        get(sorted_values, index.cast("int")).cast("double")
        for index in (floor(position), ceil(position))
    )
    return interpolate(lower, upper, position)
