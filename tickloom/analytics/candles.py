"""OHLC resampling and gap filling for chart series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    elapsed_seconds,
    epoch_ms,
    seconds,
)
from tickloom.functions.volumes import total_volume, wide_sum
from tickloom.operators.bars import BAR_SECONDS
from tickloom.operators.series import Series
from tickloom.operators.trades import first_price, last_price, group_by_window


def build_candles(
    trades: DataFrame, intervals: Sequence[int] = (MINUTE, HOUR, DAY)
) -> DataFrame:
    """Build OHLC candles for each interval in seconds. Trades are scanned once; longer intervals roll up from the shortest."""
    base_interval = min(intervals)
    if any(interval % base_interval for interval in intervals):
        raise ValueError(f"each length must be a multiple of the shortest: {intervals}")
    base_candles = group_by_window(trades, base_interval, "part_start").agg(
        first_price().alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        last_price().alias("close_price"),
        F.sum("price").alias("price_sum"),
        wide_sum("volume").alias("total_volume"),
        F.count("*").alias("trades"),
    )
    base_start = F.col("part_start")
    window_start = base_start - seconds(
        F.pmod(epoch_ms(base_start) / 1_000, F.col("window_seconds")).cast("int")
    )
    return (
        base_candles.withColumn(
            "window_seconds", F.explode(F.lit(sorted(set(intervals))))
        )
        .groupBy("symbol", "window_seconds", window_start.alias("window_start"))
        .agg(
            F.min_by("open_price", base_start).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", base_start).alias("close_price"),
            (F.sum("price_sum") / F.sum("trades")).alias("avg_price"),
            total_volume("total_volume").alias("total_volume"),
            F.sum("trades").alias("trades"),
        )
    )


def fill_gaps(bars: Series, max_fill_seconds: int = MINUTE) -> DataFrame:
    """Forward-fill missing windows between bars with the last price and zero volume, for up to ``max_fill_seconds``."""
    df = bars.framed(
        lambda window: {"next_start": F.lead("window_start").over(window)}, after=1
    ).rows
    missing_windows = (
        F.ceil(
            elapsed_seconds(F.col("window_start"), F.col("next_start")) / BAR_SECONDS
        )
        - 1
    )
    fill_count = F.least(
        F.coalesce(missing_windows, F.lit(0)), F.lit(max_fill_seconds // BAR_SECONDS)
    ).cast("int")
    age = F.col("age_seconds")
    ages = F.sequence(F.lit(0), fill_count * BAR_SECONDS, F.lit(BAR_SECONDS))
    return df.withColumn("age_seconds", F.explode(ages)).select(
        "symbol",
        (F.col("window_start") + seconds(age)).alias("window_start"),
        "avg_price",
        F.when(age == 0, F.col("total_volume")).otherwise(0).alias("total_volume"),
        age,
    )
