"""Time arithmetic in epoch milliseconds that does not depend on the session's time zone."""

import time
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The first and last millisecond of the years 1 to 9999, the range of a timestamp column.
FIRST_STORABLE_MS = -62_135_596_800_000
LAST_STORABLE_MS = 253_402_300_799_999

# Casting between TIMESTAMP and TIMESTAMP_NTZ applies the session time zone. Given a format (ignored for timestamp
# input), `to_timestamp` and `to_timestamp_ntz` only reinterpret the value, which is exact in any zone and adds no cost.
_ANY_FORMAT = "y"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def now_millis() -> int:
    """Return the current time in epoch milliseconds."""
    return time.time_ns() // 1_000_000


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    offset = dt.utcoffset()
    return dt if offset is None else dt.replace(tzinfo=None) - offset


def timestamp_literal(dt: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, matching the timestamp columns' type to allow predicate pushdown."""
    return F.lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def is_storable(millis: Column | str) -> Column:
    """Check whether epoch milliseconds fit in a timestamp column. Values sent in the wrong unit often do not."""
    return _to_column(millis).between(FIRST_STORABLE_MS, LAST_STORABLE_MS)


def to_millis(timestamp: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch milliseconds."""
    return F.unix_millis(F.to_timestamp(timestamp, _ANY_FORMAT))


def from_millis(millis: Column | str) -> Column:
    """Convert epoch milliseconds to TIMESTAMP_NTZ losslessly. Returns null outside the years 1 to 9999."""
    return F.when(
        is_storable(millis),
        F.to_timestamp_ntz(F.timestamp_millis(millis), F.lit(_ANY_FORMAT)),
    )


def floor_to(millis: Column | str, interval_ms: Column | int) -> Column:
    """Round epoch milliseconds down to the start of their interval. Intervals align to UTC midnight."""
    return _to_column(millis) - F.pmod(_to_column(millis), F.lit(interval_ms))


def utc_date(millis: Column | str) -> Column:
    """Return the UTC date of epoch milliseconds, which must be within the supported timestamp range."""
    return F.date_from_unix_date(F.floor(_to_column(millis) / DAY).cast("int"))
