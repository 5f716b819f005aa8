"""UTC timestamp arithmetic, parsing and formatting.

All arithmetic uses epoch microseconds, so results are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    pmod,
    regexp_extract,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_micros,
    when,
)

from txnrisk.functions.numbers import floor_div

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Topic events require a UTC offset without a colon; scoring requests accept any ISO 8601 offset, or none.
_DATETIME_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
_EVENT_TIMESTAMP_PATTERN = (
    rf"\A{_DATETIME_PATTERN}(\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}([0-9]{{2}})?)\z"
)
_REQUEST_TIMESTAMP_PATTERN = (
    rf"\A({_DATETIME_PATTERN})(\.[0-9]+)?(Z|[+-]([01][0-9]|2[0-3])(:?[0-5][0-9])?)?\z"
)


def to_micros(span: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return span // MICROSECOND


def from_micros(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime. Collecting a timestamp directly would use the driver's time zone."""
    return EPOCH + epoch_micros * MICROSECOND


def interval_text(span: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(span) // 1000} milliseconds"


def shift_timestamp(instant: Column | str, span: timedelta) -> Column:
    """Shift a timestamp by an exact duration, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(instant) + to_micros(span))


def periods_since_epoch(instant: Column | str, period: timedelta) -> Column:
    """Return the number of complete periods between the epoch and a timestamp."""
    return floor_div(unix_micros(instant), to_micros(period))


def truncate_to_period(instant: Column | str, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour or other period."""
    epoch_micros = unix_micros(instant)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(period))))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(periods_since_epoch(instant, DAY).cast("int"))


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert a timestamp to its UTC wall-clock time as a ``timestamp_ntz``."""
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), lit("1970-01-01").cast("timestamp_ntz")
    )


def format_wire_time(instant: Column | str) -> Column:
    """Format a timestamp as an ISO 8601 string ending in ``Z``, with microsecond precision."""
    return concat(translate(to_utc_ntz(instant).cast("string"), " ", "T"), lit("Z"))


def parse_wire_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss[.ffffff]`` with offset ``Z``, ``±hh`` or ``±hhmm``; null if invalid."""
    return when(text.rlike(_EVENT_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))


def parse_request_clock(text: Column) -> Column:
    """Parse a request's wall-clock time, ignoring its offset; null if it is not a valid ISO 8601 timestamp."""
    return regexp_extract(text, _REQUEST_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
