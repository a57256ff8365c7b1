"""Swing highs and lows, each confirmed when the price reverses by a given fraction.

In an uptrend the band spans from the high down to the reversal level, and in a downtrend from the low up to it.
A breakout in the trend direction sets a new extreme, and reaching the reversal level confirms the previous one.
"""

from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.bands import band_changes
from tickloom.operators.series import RunningAggregate, Series

# Up to this factor, prices stored as 64-bit integers can be multiplied without overflow.
_SMALL_FACTOR = 2**10


def find_reversals(series: Series, price_col: str, threshold: float) -> DataFrame:
    """Return each ``time`` and ``price`` at which a positive decimal price reverses by ``threshold``, compared exactly.

    The series must be ordered by one column. ``extreme`` holds the time and price of the confirmed peak or trough.
    """
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    if not 0 < numerator < denominator <= 10_000:
        raise ValueError(
            f"the threshold must lie between 0 and 1 and have at most four decimals, not {threshold}"
        )

    def exits_band(
        extremes: np.ndarray, rising: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> np.ndarray:
        if denominator + numerator >= _SMALL_FACTOR:
            extremes, lows, highs = (
                prices.astype(object) for prices in (extremes, lows, highs)
            )
        reversed_down = lows * denominator <= extremes * (denominator - numerator)
        reversed_up = highs * denominator >= extremes * (denominator + numerator)
        return np.where(
            rising, reversed_down | (highs > extremes), reversed_up | (lows < extremes)
        )

    # Until the first reversal, track both the running high and the running low. Ties go to the earliest.
    (time_col,), price = series.order, F.col(price_col)
    with_extremes = series.storing_hot_rows().running(
        high=RunningAggregate(
            F.struct(
                (-price).alias("depth"),
                price.alias("price"),
                F.col(time_col).alias("time"),
            ),
            "min",
        ),
        low=RunningAggregate(
            F.struct(
                price.alias("depth"),
                price.alias("price"),
                F.col(time_col).alias("time"),
            ),
            "min",
        ),
    )
    reversed_down = _times(price, denominator) <= _times(
        F.col("high.price"), denominator - numerator
    )
    reversed_up = _times(price, denominator) >= _times(
        F.col("low.price"), denominator + numerator
    )
    origin = (
        F.when(reversed_down, F.col("high"))
        .when(reversed_up, F.col("low"))
        .alias("origin")
    )
    columns = [
        *series.partition,
        time_col,
        price.alias("price"),
        F.when(reversed_down | reversed_up, reversed_up).alias("opens"),
        origin,
    ]
    points = with_extremes.changed(lambda df: df.select(columns))

    reversals = band_changes(points, exits_band).where(
        ~F.col("rising").eqNullSafe(F.col("previous.rising"))
    )
    extreme = F.struct(
        F.coalesce(F.col("previous")[time_col], "origin.time").alias("time"),
        F.coalesce("previous.price", "origin.price").alias("price"),
    )
    return reversals.select(
        *series.key, F.col(time_col).alias("time"), "price", extreme.alias("extreme")
    )


def _times(price: Column, factor: int) -> Column:
    """Multiply ``price`` by ``factor``, limiting their precision first so Spark does not reduce the result's scale."""
    return price.cast("decimal(32,10)") * F.lit(factor).cast("decimal(5,0)")
