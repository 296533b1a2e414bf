"""The suspect line: `start, end, ip, requests, categories, ratio`, as flag sinks read it."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separators: event-time jobs write the first, arrival-time jobs the second.
SPACED_SEPARATOR = ", "
COMPACT_SEPARATOR = ","


def format_suspect_line(
    separator: str = SPACED_SEPARATOR,
    start: str = "utime_start",
    end: str = "utime_end",
) -> Column:
    """Format a suspect window. The ratio has six decimal places, or is `Infinity` or `NaN`."""
    if separator not in (SPACED_SEPARATOR, COMPACT_SEPARATOR):
        raise ValueError(
            f"separator must be {SPACED_SEPARATOR!r} or {COMPACT_SEPARATOR!r}, got {separator!r}"
        )
    line_format = separator.join(["%d", "%d", "%s", "%d", "%d", "%.6f"])
    return F.format_string(
        line_format, start, end, "ip", "cnt", "uniq_cnt", "ratio"
    ).alias("line")


def extract_ip(line: Column) -> Column:
    """Extract the IP address from a suspect line, or null if the field is missing or empty."""
    return F.nullif(_extract_field(line, 3), F.lit(""))


def extract_window_end(line: Column) -> Column:
    """Extract the window end from a suspect line, or null unless it is a 64-bit integer."""
    text = _extract_field(line, 2)
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("long"))


def _extract_field(line: Column, position: int) -> Column:
    return F.trim(F.split_part(line, F.lit(","), F.lit(position)))
