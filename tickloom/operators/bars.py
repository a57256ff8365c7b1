"""Bars: a symbol's average price, total volume and price change over a time window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import decimal_difference
from tickloom.functions.times import floor_time, seconds
from tickloom.functions.volumes import total_volume, wide_sum
from tickloom.operators.keyed import last_write_wins
from tickloom.operators.series import Series
from tickloom.operators.trades import (
    TRADE_ORDER,
    first_price,
    last_price,
    group_by_window,
)

BAR_SECONDS = 5
BAR_SUMS = ("trades", "price_sum", "price_count", "total_volume")


def bar_aggregates(order: Sequence[str] = TRADE_ORDER) -> list[Column]:
    """Return the expressions that aggregate trades into a bar. ``order`` determines the first and last trade."""
    return [
        F.avg("price").alias("avg_price"),
        total_volume().alias("total_volume"),
        (last_price(order) - first_price(order)).alias("price_change"),
        F.count("*").alias("trades"),
    ]


def bar_sums() -> list[Column]:
    """Return the additive trade aggregates named in ``BAR_SUMS``. Unlike an average, these can be rolled up."""
    sums = [F.count("*"), F.sum("price"), F.count("price"), wide_sum("volume")]
    return [total.alias(name) for name, total in zip(BAR_SUMS, sums)]


def mean_price() -> Column:
    """Return the average price from the ``bar_sums`` columns, or null if there are no prices."""
    return F.try_divide("price_sum", "price_count")


def bar_start() -> Column:
    return floor_time("event_time", BAR_SECONDS).alias("window_start")


def bar_end() -> Column:
    return (F.col("window_start") + seconds(BAR_SECONDS)).alias("window_end")


def recompute_bars(trades: DataFrame) -> DataFrame:
    """Rebuild all bars from logged trades, including late ones, with price changes in both trade and arrival order."""
    arrival_change = last_price(["write_id"]) - first_price(["write_id"])
    *metrics, count = bar_aggregates()
    bars = group_by_window(trades, BAR_SECONDS).agg(
        *metrics, arrival_change.alias("arrival_price_change"), count
    )
    return bars.select("symbol", "window_start", bar_end(), *bars.columns[2:])


def stored_bars(bar_log: DataFrame) -> DataFrame:
    """Return the bar table's current state: the latest logged write per symbol and window start."""
    return last_write_wins(bar_log, ["symbol", "window_start"], ["write_id"])


def priced_bar_series(bar_log: DataFrame) -> Series:
    """Return each symbol's stored bars with a non-null average price, in time order."""
    bars = stored_bars(bar_log).where(F.col("avg_price").isNotNull())
    bars = bars.select("symbol", "window_start", "avg_price", "total_volume")
    return Series.of(bars, ["symbol"], ["window_start"], like=bar_log)


def with_bar_changes(bars: Series) -> Series:
    """Add ``previous_start`` and ``previous_price`` from the preceding bar, and the exact difference ``avg_change``."""
    lagged = bars.with_previous(
        previous_start="window_start", previous_price="avg_price"
    )
    return lagged.with_columns(
        avg_change=decimal_difference(F.col("avg_price"), F.col("previous_price"))
    )
