"""Common views of the trade log, used as input by most jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tickloom.functions.times import floor_time
from tickloom.operators.keyed import last_write_wins, sort_key
from tickloom.operators.series import Series

TRADE_ORDER = ("event_time", "write_id")


def is_keyed() -> Column:
    return F.col("symbol").isNotNull() & F.col("event_time").isNotNull()


def has_usable_price() -> Column:
    """Return a predicate that is true for a finite positive price and null for a null price."""
    return (F.col("price") > 0) & (F.col("price") < float("inf"))


def keyed_trades(df: DataFrame) -> DataFrame:
    """Filter to rows with a non-null symbol and event time. Does not deduplicate."""
    return df.where(is_keyed())


def priced_trades(df: DataFrame) -> DataFrame:
    """Filter to keyed trades with a finite positive price, for which returns and ratios are well defined."""
    return df.where(is_keyed() & has_usable_price())


def raw_rows(trade_log: DataFrame) -> DataFrame:
    """Reconstruct the raw table from the log, keeping the latest write per symbol and event time."""
    writes = keyed_trades(trade_log).select(
        "symbol", "event_time", "price", "volume", "write_id"
    )
    return last_write_wins(writes, ["symbol", "event_time"], ["write_id"])


def trade_date() -> Column:
    return F.col("event_time").cast("date").alias("trade_date")


def trade_series(trades: DataFrame) -> Series:
    """Build a series per symbol, ordered by event time and write ID."""
    return Series.of(trades, ["symbol"], TRADE_ORDER)


def group_by_window(
    trades: DataFrame, window_seconds: int, start_col: str = "window_start"
) -> GroupedData:
    """Group trades by symbol and tumbling window, with the window's start time in ``start_col``."""
    # First and last prices need a sort, which is much faster with time as the leading key.
    return trades.groupBy(
        floor_time("event_time", window_seconds).alias(start_col), "symbol"
    )


def first_price(order_by: Sequence[str] = TRADE_ORDER) -> Column:
    """Return an aggregate for the price of the first trade by ``order_by``, even if null."""
    return F.min_by("price", sort_key(order_by))


def last_price(order_by: Sequence[str] = TRADE_ORDER) -> Column:
    """Return an aggregate for the price of the last trade by ``order_by``, even if null."""
    return F.max_by("price", sort_key(order_by))


def close_series(trades: DataFrame, window_seconds: int, *extra_aggs: Column) -> Series:
    """Build each symbol's series of ``close`` and ``extra_aggs`` per non-empty window, ordered by ``window_start``."""
    closes = group_by_window(trades, window_seconds).agg(
        last_price().alias("close"), *extra_aggs
    )
    windowed_trades = trades.withColumn(
        "window_start", floor_time("event_time", window_seconds)
    )
    return Series.of(closes, ["symbol"], ["window_start"], like=windowed_trades)
