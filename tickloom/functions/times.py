"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400

# The last millisecond of the year 9999.
LAST_EPOCH_MS = 253_402_300_799_999


def utc_timestamp_literal(time: datetime | str | None) -> Column:
    """Create a ``timestamp_ntz`` literal from a naive datetime or an ISO string."""
    return F.lit(None if time is None else str(time)).cast("timestamp_ntz")


def seconds(count: int | Column) -> Column:
    """Return an interval of ``count`` seconds."""
    return F.expr("INTERVAL 1 SECOND") * count


def floor_time(time: str | Column, window_seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window of ``window_seconds`` that contains ``time``.

    Uses Spark's ``window``, so rows with a null timestamp are dropped, and each ``select`` or
    ``groupBy`` supports only one window duration.
    """
    return F.window(time, f"{window_seconds} seconds").start


def elapsed_micros(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, _microsecond())


def elapsed_ms(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    micros = elapsed_micros(start, end)
    return F.call_function("div", micros - F.pmod(micros, 1_000), F.lit(1_000))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a double."""
    return elapsed_micros(start, end) / 1e6


def epoch_micros(time: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return elapsed_micros(_epoch(), time)


def epoch_ms(time: Column) -> Column:
    """Return the milliseconds since the Unix epoch, rounded down."""
    return elapsed_ms(_epoch(), time)


def from_epoch_ms(ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside the years 1970 to 9999."""
    return F.when(
        ms.between(0, LAST_EPOCH_MS), _epoch() + F.expr("INTERVAL 1 MILLISECOND") * ms
    )


def to_timestamp_ltz(time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp_ltz``, the only type that watermarks accept."""
    return F.timestamp_micros(epoch_micros(time))


def from_timestamp_ltz(instant: Column) -> Column:
    """Convert a ``timestamp_ltz`` to a UTC ``timestamp_ntz``."""
    return _epoch() + _microsecond() * F.unix_micros(instant)


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01'")


def _microsecond() -> Column:
    return F.expr("INTERVAL 1 MICROSECOND")
