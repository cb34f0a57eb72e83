"""Timestamp parsing, formatting and bucketing in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirwatch.functions.text import to_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_YEAR = "(?!0000)[0-9]{4}"
_HOURS = "(?:[01][0-9]|2[0-3])"
_SIXTIETHS = "[0-5][0-9]"
_DATE = _YEAR + "-[0-9]{1,2}-[0-9]{1,2}"
_PADDED_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"
_DATETIME_MINUTES = f"{_DATE}[T ]{_HOURS}:{_SIXTIETHS}"
_DATETIME_SECONDS = rf"{_DATETIME_MINUTES}:{_SIXTIETHS}(?:\.[0-9]{{1,6}})?"
_UTC_OFFSET = f"Z|[+-](?:(?:0[0-9]|1[0-7]):{_SIXTIETHS}|18:00)"
_COMPACT_DATETIME = (
    f"({_YEAR})([0-9]{{2}})([0-9]{{2}})T({_HOURS})({_SIXTIETHS})({_SIXTIETHS})"
)


def parse_time(text: Column | str, unpadded_dates: bool = True) -> Column:
    """Parse an ISO-like string as a timestamp, or null if invalid. The offset defaults to UTC.

    Spark's cast alone would also accept "2025", "12:04" and "now", so only the formats below are
    cast, after being normalized to a full timestamp with a time zone. ``unpadded_dates`` allows
    date-only values without zero padding, such as "2025-1-3".
    """
    text = to_column(text)
    formats = {
        _DATETIME_SECONDS: F.concat(text, F.lit("Z")),
        f"{_DATETIME_SECONDS}(?:{_UTC_OFFSET})": text,
        _DATETIME_MINUTES: F.concat(text, F.lit(":00Z")),
        f"{_DATETIME_MINUTES}(?:{_UTC_OFFSET})": F.regexp_replace(
            text, f"(?:{_UTC_OFFSET})$", ":00$0"
        ),
        _DATE if unpadded_dates else _PADDED_DATE: F.concat(text, F.lit("T00:00:00Z")),
        _COMPACT_DATETIME: F.regexp_replace(
            text, _COMPACT_DATETIME, "$1-$2-$3T$4:$5:$6Z"
        ),
    }
    candidates = (
        F.when(text.rlike(rf"\A{pattern}\z"), normalized)
        for pattern, normalized in formats.items()
    )
    timestamp = F.coalesce(*candidates).try_cast("timestamp")
    min_timestamp = F.lit("0001-01-01T00:00:00Z").cast("timestamp")
    max_timestamp = F.lit("9999-12-31T23:59:59.999999Z").cast("timestamp")
    return F.when(timestamp.between(min_timestamp, max_timestamp), timestamp)


def iso_text(timestamp: Column | str) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS`` in UTC, with six fractional digits unless all are zero."""
    micros = F.unix_micros(timestamp)
    utc_ntz = (
        F.expr("TIMESTAMP_NTZ '1970-01-01'")
        + F.expr("INTERVAL '0.000001' SECOND") * micros
    )
    text = F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(micros % MICROS_PER_SECOND == 0, text).otherwise(
        F.rpad(text, 26, "0")
    )


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating a naive ``dt`` as UTC."""
    return F.lit(dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc))


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return fractional seconds since the Unix epoch."""
    return F.unix_micros(timestamp) / MICROS_PER_SECOND


def _floor_micros(timestamp: Column | str, period_micros: int) -> Column:
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, F.lit(period_micros))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(_floor_micros(timestamp, MICROS_PER_HOUR))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (
        F.pmod(F.unix_micros(timestamp), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR
    ).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(
        (_floor_micros(timestamp, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC calendar month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_start_of_day(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return F.timestamp_micros(F.unix_date(day) * F.lit(MICROS_PER_DAY))
