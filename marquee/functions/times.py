"""Arithmetic on timezone-naive (`timestamp_ntz`) timestamps.

`date_trunc` and Python datetime literals apply a time zone conversion, which shifts timestamps
that fall in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, expr, lit, pmod


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store it."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(dt: datetime) -> Column:
    """Build a `timestamp_ntz` literal, converting timezone-aware datetimes to UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return lit(dt.isoformat()).cast("timestamp_ntz")


def request_time(as_of: datetime) -> Column:
    """Return the request's `ts`, falling back to `as_of` when it is null."""
    return coalesce("ts", timestamp_literal(as_of))


def to_epoch_micros(ts: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch (negative before 1970)."""
    return call_function(
        "div", ts - timestamp_literal(datetime(1970, 1, 1)), _microsecond_interval()
    )


def truncate_to_second(ts: Column) -> Column:
    """Truncate a timestamp to the second."""
    return _truncate_time(ts, 1_000_000)


def truncate_to_hour(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return _truncate_time(ts, 3_600_000_000)


def descending_time_key(ts: Column) -> Column:
    """Return a key that orders timestamps latest first when sorted ascending."""
    return -to_epoch_micros(ts)


def _truncate_time(ts: Column, unit_micros: int) -> Column:
    return ts - _microsecond_interval() * pmod(to_epoch_micros(ts), lit(unit_micros))


def _microsecond_interval() -> Column:
    return expr("INTERVAL '0.000001' SECOND")
