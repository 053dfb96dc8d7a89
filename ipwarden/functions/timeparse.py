"""Time helpers that give the same answer in every session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# ISO-8601 date or date-time: 'T' or a space between date and time, optional
# seconds and fraction, optional 'Z' or +hh:mm / -hh:mm.  No zone means UTC.
ISO_TIME_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?)?"
    r"(Z|[+-]\d{2}:\d{2})?$"
)
EPOCH_SECONDS_PATTERN = r"^[0-9]+$"
# The end of the year 9999.  Larger numbers are milli-, micro- or nanoseconds.
MAX_EPOCH_SECONDS = 253_402_300_799


def parse_iso_time(text: Column) -> Column:
    """ISO-8601 text to a timestamp; anything else gives NULL.

    The pattern is matched once; its parts then stand at known places.
    """
    size = F.length(text)
    has_offset = (size >= 16) & F.substring(text, -6, 1).isin("+", "-")
    zone = F.when(has_offset, F.substring(text, -6, 6)).otherwise(F.lit("Z"))
    local = F.when(has_offset, F.substring(text, F.lit(1), size - 6)).otherwise(F.rtrim(text, F.lit("Z")))
    # a date alone, or a time without seconds, is filled up to whole seconds
    filled = F.concat(local, F.substring(F.lit("0000-00-00T00:00:00"), F.length(local) + 1, F.lit(19)))
    return F.when(text.rlike(ISO_TIME_PATTERN), F.concat(filled, zone).try_cast("timestamp"))


def parse_epoch_seconds(text: Column) -> Column:
    """Digits as whole epoch seconds; NULL past the year 9999."""
    seconds = text.try_cast("long")
    return F.when(text.rlike(EPOCH_SECONDS_PATTERN) & (seconds <= MAX_EPOCH_SECONDS),
                  F.timestamp_seconds(seconds))


def parse_event_time(text: Column) -> Column:
    """Event time from text: whole epoch seconds, or ISO-8601 as above."""
    return (
        F.when(text.rlike(EPOCH_SECONDS_PATTERN), parse_epoch_seconds(text))
        .otherwise(parse_iso_time(text))
    )


def floor_micros(ts: Column, step_micros: int) -> Column:
    """Epoch microseconds of the start of the aligned bucket holding ``ts``."""
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(step_micros).cast("long"))


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    return F.timestamp_micros(floor_micros(ts, seconds * MICROS_PER_SECOND))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    day = 86_400 * MICROS_PER_SECOND
    return F.date_from_unix_date((floor_micros(ts, day) / F.lit(day)).cast("int"))


def utc_hour(ts: Column) -> Column:
    return floor_time(ts, 3600)


def truncate_to_millis(ts: Column) -> Column:
    """Cut a timestamp down to whole milliseconds (the alert table's precision)."""
    return F.timestamp_micros(floor_micros(ts, 1000))
