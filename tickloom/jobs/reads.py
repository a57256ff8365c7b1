"""Dashboard queries against the stored tables, filtered by symbol and lookback window.

Queries scan only the date partitions in the window. Rows are clustered by symbol, so Parquet statistics skip the rest.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.dashboard import Selection
from tickloom.functions.prices import to_decimal_price
from tickloom.operators.series import Series
from tickloom.sources.market_tables import Store


def read_chart_points(
    raw: Store,
    bars: Store,
    raw_selections: Sequence[Selection],
    bar_selections: Sequence[Selection],
) -> DataFrame:
    """Return the selected points of the 'raw' and 'bar' series, with decimal prices, numbered per symbol and series.

    Each list must contain at least one selection, and selections within a list must not share a symbol.
    """
    trades_df = _read_selections(raw, raw_selections, "event_time")
    trades_df = trades_df.select(
        "symbol",
        F.lit("raw").alias("series"),
        "point_time",
        _ensure_decimal_price(trades_df, "price"),
        "volume",
    )
    bars_df = _read_selections(bars, bar_selections, "window_start").withColumnsRenamed(
        {"avg_price": "price"}
    )
    prices = [
        _ensure_decimal_price(bars_df, name) for name in ("price", "price_change")
    ]
    volume = F.col("total_volume").alias("volume")
    bars_df = bars_df.select(
        "symbol", F.lit("bar").alias("series"), "point_time", *prices, volume
    )
    points = Series.of(
        trades_df.unionByName(bars_df, allowMissingColumns=True),
        ["symbol", "series"],
        ["point_time"],
    )
    numbered_df = points.numbered("point_no").rows
    return numbered_df.select(
        "symbol", "series", "point_time", "point_no", "price", "volume", "price_change"
    )


def _read_selections(
    table: Store, selections: Sequence[Selection], time_col: str
) -> DataFrame:
    dfs = [
        table.read(selection.first_date).where(selection.covers(time_col))
        for selection in selections
    ]
    return reduce(DataFrame.union, dfs).withColumnRenamed(time_col, "point_time")


def _ensure_decimal_price(df: DataFrame, price_col: str) -> Column:
    return (
        to_decimal_price(F.col(price_col)).alias(price_col)
        if dict(df.dtypes)[price_col] == "double"
        else F.col(price_col)
    )
