"""Arithmetic, formatting and parsing for ``timestamp_ntz`` columns.

Built-ins such as ``date_format`` and ``timestampdiff`` first convert to the session time zone, which
shifts timestamps that fall in a DST gap. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    make_dt_interval,
    regexp_extract,
    replace,
    rpad,
    split_part,
    substring_index,
    timestamp_seconds,
    unix_micros,
)

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?\z"


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def days_before(timestamp: Column, days: int) -> Column:
    return timestamp - make_dt_interval(lit(days))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def as_instant(timestamp: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as a UTC instant. Watermarks require the ``timestamp`` type."""
    return timestamp_seconds(seconds_between(timestamp_ntz_lit(EPOCH), timestamp))


def to_utc_ntz(instant: Column) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_lit(EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(
        instant
    )


def format_timestamp(timestamp: Column, separator: str = " ") -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss.ffffff`` with exactly six fractional digits, preserving nulls."""
    text = timestamp.cast("string")
    whole_seconds = replace(substring_index(text, ".", 1), lit(" "), lit(separator))
    return concat(
        whole_seconds, lit("."), rpad(split_part(text, lit("."), lit(2)), 6, "0")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a full ISO timestamp with no zone, truncated to microseconds. Other input yields null."""
    return regexp_extract(text, TIMESTAMP_PATTERN, 0).try_cast("timestamp_ntz")
