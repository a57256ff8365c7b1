"""Event-time window aggregations over a stream of keyed trades.

All symbols share one watermark: the maximum event time seen, minus a delay. Each window is emitted
once, when the watermark reaches its end. Its state is then evicted and late trades for it are dropped.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, floor_time, seconds, to_timestamp_ltz
from tickloom.functions.volumes import total_volume, wide_sum
from tickloom.operators.bars import BAR_SECONDS, bar_aggregates, bar_sums
from tickloom.operators.trades import (
    TRADE_ORDER,
    first_price,
    has_usable_price,
    last_price,
)

WATERMARK_SECONDS = 10

# A stream's initial watermark is the Unix epoch, so Spark would treat any earlier trade as late data.
_INITIAL_WATERMARK = datetime(1970, 1, 1)


def closed_bars(
    trades: DataFrame,
    order_by: Sequence[str] = TRADE_ORDER,
    window_seconds: int = BAR_SECONDS,
    delay: int = WATERMARK_SECONDS,
) -> DataFrame:
    """Aggregate trades into bars per symbol. ``order_by`` determines each bar's first and last trade."""
    return _aggregate_tumbling_windows(
        trades, bar_aggregates(order_by), window_seconds, delay
    )


def aggregate_bar_sums(
    trades: DataFrame, window_seconds: int = BAR_SECONDS, delay: int = WATERMARK_SECONDS
) -> DataFrame:
    """Compute ``bar_sums`` per symbol and tumbling window."""
    return _aggregate_tumbling_windows(trades, bar_sums(), window_seconds, delay)


def aggregate_panes(
    trades: DataFrame, window_seconds: int = BAR_SECONDS, delay: int = WATERMARK_SECONDS
) -> DataFrame:
    """Compute sums and first and last prices per symbol and window, for rolling up into longer bars."""
    price_aggregates = [
        first_price().alias("first_price"),
        last_price().alias("last_price"),
    ]
    return _aggregate_tumbling_windows(
        trades, bar_sums() + price_aggregates, window_seconds, delay
    )


def aggregate_symbol_activity(
    trades: DataFrame, window_seconds: int = MINUTE, delay: int = WATERMARK_SECONDS
) -> DataFrame:
    """Compute trade count, total positive volume and turnover at usable prices per symbol and window."""
    positive_volume = F.when(F.col("volume") > 0, F.col("volume"))
    aggregates = [
        F.count("*").alias("trades"),
        F.coalesce(wide_sum(positive_volume), F.lit(0)).alias("total_volume"),
        F.coalesce(
            F.sum(F.when(has_usable_price(), F.col("price") * positive_volume)),
            F.lit(0.0),
        ).alias("turnover"),
    ]
    return _aggregate_tumbling_windows(trades, aggregates, window_seconds, delay)


def sessionize_trades(
    trades: DataFrame, gap_seconds: int = MINUTE, delay: int = WATERMARK_SECONDS
) -> DataFrame:
    """Aggregate each symbol's trades into sessions with at most ``gap_seconds`` between consecutive trades."""
    # Sessions depend only on time differences, so shift event times forward so none precedes the initial watermark.
    shifted_time = to_timestamp_ltz(
        F.col("event_time") + (_INITIAL_WATERMARK - datetime.min)
    )
    sessions = _with_watermark(trades, shifted_time, delay).groupBy(
        "symbol", F.session_window("clock", f"{gap_seconds} seconds")
    )
    return sessions.agg(
        F.min("event_time").alias("burst_start"),
        F.max("event_time").alias("burst_end"),
        F.count("*").alias("trades"),
        total_volume().alias("total_volume"),
        (last_price() - first_price()).alias("price_change"),
    ).drop("session_window")


def _aggregate_tumbling_windows(
    trades: DataFrame, aggregates: list[Column], window_seconds: int, delay: int
) -> DataFrame:
    # Windows before the initial watermark keep their original window_start and close with the first window after it.
    clamped_time = F.greatest(
        to_timestamp_ltz(F.col("event_time")), F.timestamp_seconds(F.lit(0))
    )
    watermarked = _with_watermark(
        trades.withColumn("window_start", floor_time("event_time", window_seconds)),
        clamped_time,
        delay,
    )
    windows = watermarked.groupBy(
        "window_start", "symbol", F.window("clock", f"{window_seconds} seconds")
    ).agg(*aggregates)
    window_end = (F.col("window_start") + seconds(window_seconds)).alias("window_end")
    return windows.select("symbol", "window_start", window_end, *windows.columns[3:])


def _with_watermark(trades: DataFrame, event_time: Column, delay: int) -> DataFrame:
    return trades.withColumn("clock", event_time).withWatermark(
        "clock", f"{delay} seconds"
    )
