"""Arithmetic on epoch times.

Client-reported times can be any 64-bit value, far beyond the timestamp range. Times therefore stay
integers for as long as possible, which also makes results independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

# The first second of year 1 and the last of year 9999.
MIN_CALENDAR_SECOND = -62_135_596_800
MAX_CALENDAR_SECOND = 253_402_300_799

_MAX_LONG = 2**63 - 1
_MAX_TIMESTAMP_SECOND = _MAX_LONG // MICROS_PER_SECOND


def floor_to(time: Column | str, step: int | Column) -> Column:
    """Round `time` down to a multiple of `step`, returning null on 64-bit overflow."""
    return F.try_subtract(time, F.pmod(time, F.lit(step)))


def floor_div(time: Column | str, step: int) -> Column:
    """Return the bucket index floor(time / step). Unlike the bucket start, it cannot overflow."""
    time = F.col(time) if isinstance(time, str) else time
    return F.call_function("div", time, F.lit(step)) - (time % step < 0).cast("int")


def ceil_to(time: Column, step: int) -> Column:
    """Round `time` up to a multiple of `step`."""
    return floor_to(time + (step - 1), step)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return `end - start` for two epoch seconds, or the maximum 64-bit integer on overflow."""
    return F.coalesce(F.try_subtract(end, start), F.lit(_MAX_LONG))


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its minute, hour or other period, in epoch seconds."""
    return floor_to(F.unix_seconds(timestamp), seconds)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if outside the timestamp range."""
    in_range = seconds.between(-_MAX_TIMESTAMP_SECOND, _MAX_TIMESTAMP_SECOND)
    return F.timestamp_seconds(F.when(in_range, seconds))


def epoch_to_calendar_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if outside the years 1 to 9999."""
    in_range = seconds.between(MIN_CALENDAR_SECOND, MAX_CALENDAR_SECOND)
    return F.timestamp_seconds(F.when(in_range, seconds))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, regardless of local clock changes such as DST."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds between two timestamps, including fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(seconds / DAY).cast("int"))


def format_utc(seconds: Column) -> Column:
    """Format epoch seconds as a UTC string, such as `2025-10-25 21:01:00.000`."""
    timestamp_ntz = F.timestamp_add(
        "SECOND", seconds, F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return F.concat(timestamp_ntz.cast("string"), F.lit(".000"))


def timestamp_ntz_to_epoch(timestamp_ntz: Column) -> Column:
    """Convert a timestamp without time zone to epoch seconds, interpreting it as UTC."""
    days = F.unix_date(timestamp_ntz.cast("date")).cast("long")
    second_of_day = (
        F.hour(timestamp_ntz) * HOUR
        + F.minute(timestamp_ntz) * MINUTE
        + F.second(timestamp_ntz)
    )
    return days * DAY + second_of_day
