"""Overflow-safe volume aggregation.

A single extreme trade size must not fail a job, so sums use a wide decimal and only results are cast to bigint.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_VOLUME = "decimal(38,0)"


def wide_sum(volume: str | Column) -> Column:
    """Aggregate function: return the exact sum of 64-bit volumes as a ``WIDE_VOLUME``."""
    return F.sum(
        (F.col(volume) if isinstance(volume, str) else volume).cast(WIDE_VOLUME)
    )


def try_cast_to_long(total: str | Column) -> Column:
    """Cast a decimal total to bigint, returning null on overflow."""
    return (F.col(total) if isinstance(total, str) else total).try_cast("bigint")


def total_volume(volume: str = "volume") -> Column:
    """Aggregate function: return the total volume as a bigint; null on overflow or if there are no non-null values."""
    return try_cast_to_long(wide_sum(volume))
