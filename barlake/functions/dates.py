"""Date and timestamp expressions that are independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    substring,
    timestamp_diff,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def extract_date_string(bar_time: Column | str) -> Column:
    """Extract the date part of a provider's timestamp string."""
    return substring(bar_time, 1, 10)


def trading_day(bar_time: Column) -> Column:
    """The day at the exchange in a stamp like ``2023-01-02 00:00:00+05:30``, or null if there is none.

    The day is read from the text, because converting the instant to another zone would move it.
    """
    return when(
        bar_time.rlike(_ISO_DATE_PATTERN),
        extract_date_string(bar_time).try_cast("date"),
    )


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(instant), "month")


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(instant) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def format_iso_date(date: Column) -> Column:
    """Format a date as ``YYYY-MM-DD``."""
    return date.cast("string")


def utc_text(instant: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS`` in UTC, truncating fractional seconds."""
    since_epoch = expr("INTERVAL '1' SECOND") * unix_seconds(instant)
    return (expr(_EPOCH_NTZ) + since_epoch).cast("string")


def from_utc_clock(reading: Column) -> Column:
    """Convert a string or ``timestamp_ntz`` value to a timestamp, interpreting it as UTC."""
    return timestamp_micros(
        timestamp_diff("MICROSECOND", expr(_EPOCH_NTZ), reading.cast("timestamp_ntz"))
    )
