"""Dashboard queries over the write logs of the raw table and the bar table."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.analytics import candles, dashboard
from tickloom.analytics.dashboard import (
    DEFAULT_LOOKBACK_HOURS,
    Selection,
    get_latest_time,
)
from tickloom.jobs.dashboard import Dashboard
from tickloom.operators.bars import priced_bar_series
from tickloom.operators.trades import priced_trades
from tickloom.plans.shared_sql import (
    BAR_WINDOW,
    PRICED_BARS,
    PRICED_TRADES,
    RAW_ROWS,
    STORED_BARS,
    TRADES,
    time_bucket,
)
from tickloom.sources.captures import read_capture
from tickloom.sources.scratch import materialize, scratch_folder

# The initially selected symbol, each menu's default symbols, and the bare venue name excluded from menus.
SELECTED_SYMBOL = "VELTRIX:ORBUSD"
MENUS = {
    "standard": ("NORVA FX:1", "VELTRIX:ORBUSD", "QZLA"),
    "fallback": ("NORVA FX:0", "VELTRIX:ORBUSD", "QZLA"),
}
HIDDEN_SYMBOLS = ("VELTRIX",)


def available_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct symbols in the raw table."""
    return dashboard.available_symbols(read_capture(spark, data_dir, "trade_log"))


AVAILABLE_SYMBOLS_SQL = f"SELECT DISTINCT symbol FROM {TRADES} WHERE symbol <> ''"


def symbol_menu(
    spark: SparkSession, data_dir: str, menus: Mapping[str, Sequence[str]] = MENUS
) -> DataFrame:
    """Build each menu from its default symbols that have data, adding the other symbols only if a default has none."""
    symbols = materialize(available_symbols(spark, data_dir), "symbols")
    menu_dfs = [
        dashboard.symbol_menu(symbols, defaults, HIDDEN_SYMBOLS).select(
            F.lit(name).alias("menu"), "*"
        )
        for name, defaults in menus.items()
    ]
    return reduce(DataFrame.unionByName, menu_dfs)


SYMBOL_MENU_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS menu, symbol, row_number() OVER (ORDER BY place NULLS LAST, symbol) AS menu_no,
        place IS NOT NULL AS is_default
    FROM (
        SELECT symbol, list_position({list(defaults)}, symbol) AS place FROM ({AVAILABLE_SYMBOLS_SQL})
        QUALIFY place IS NOT NULL OR (count(place) OVER () < {len(defaults)} AND symbol NOT IN {list(HIDDEN_SYMBOLS)})
    )
    """ for name, defaults in MENUS.items())


def raw_series(
    spark: SparkSession, data_dir: str, symbol: str = SELECTED_SYMBOL
) -> DataFrame:
    """Return one symbol's full price and volume history, numbered in time order."""
    return dashboard.price_series(
        read_capture(spark, data_dir, "trade_log"), Selection(symbol)
    ).drop("symbol")


RAW_SERIES_SQL = f"""
    SELECT event_time, row_number() OVER (ORDER BY event_time) AS point_no, price, volume
    FROM {RAW_ROWS} WHERE symbol = '{SELECTED_SYMBOL}'
"""


def raw_series_lookback(
    spark: SparkSession, data_dir: str, hours: int = DEFAULT_LOOKBACK_HOURS
) -> DataFrame:
    """Return each symbol's prices and volumes within the lookback window, numbered in time order."""
    trade_log = read_capture(spark, data_dir, "trade_log")
    return dashboard.price_series(
        trade_log, Selection(hours=hours, now=get_latest_time(trade_log, "received_at"))
    )


RAW_SERIES_LOOKBACK_SQL = f"""
    SELECT symbol, event_time, row_number() OVER (PARTITION BY symbol ORDER BY event_time) AS point_no, price, volume
    FROM {RAW_ROWS} WHERE event_time >= (SELECT max(received_at) - INTERVAL 24 HOUR FROM trade_log)
"""


def bar_series(
    spark: SparkSession, data_dir: str, symbol: str = SELECTED_SYMBOL
) -> DataFrame:
    """Return one symbol's full history of stored bars, numbered in time order."""
    return dashboard.bar_series(
        read_capture(spark, data_dir, "bar_log"), Selection(symbol)
    ).drop("symbol")


BAR_SERIES_SQL = f"""
    SELECT window_start, row_number() OVER (ORDER BY window_start) AS point_no, avg_price, price_change, total_volume
    FROM {STORED_BARS} WHERE symbol = '{SELECTED_SYMBOL}'
"""


def bar_series_lookback(
    spark: SparkSession, data_dir: str, hours: int = DEFAULT_LOOKBACK_HOURS
) -> DataFrame:
    """Return each symbol's stored bars within the lookback window, numbered in time order."""
    bar_log = read_capture(spark, data_dir, "bar_log")
    return dashboard.bar_series(
        bar_log, Selection(hours=hours, now=get_latest_time(bar_log, "written_at"))
    )


BAR_SERIES_LOOKBACK_SQL = f"""
    SELECT symbol, window_start, row_number() OVER ({BAR_WINDOW}) AS point_no, avg_price, price_change, total_volume
    FROM {STORED_BARS} WHERE window_start >= (SELECT max(written_at) - INTERVAL 24 HOUR FROM bar_log)
"""


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest average price, price change and volume, formatted for display."""
    return dashboard.latest_metrics(read_capture(spark, data_dir, "bar_log"))


def _half_even_text_sql(column: str, scale: int) -> str:
    unscaled = f"replace(abs({column})::VARCHAR, '.', '')::HUGEINT"
    divisor = 10 ** (10 - scale)
    rounded = f"(({unscaled} + {divisor // 2 - 1} + {unscaled} // {divisor} % 2) // {divisor})"
    fraction = f"lpad(({rounded} % {10**scale})::VARCHAR, {scale}, '0')"
    return (
        f"if({column} < 0, '-', '') || ({rounded} // {10**scale}) || '.' || {fraction}"
    )


LATEST_METRICS_SQL = f"""
    SELECT symbol, window_start,
        coalesce('$' || {_half_even_text_sql("avg_price", 2)}, 'N/A') AS avg_price_text,
        coalesce({_half_even_text_sql("price_change", 4)}, 'N/A') AS delta_text,
        coalesce('$' || {_half_even_text_sql("price_change", 4)}, 'N/A') AS change_text,
        coalesce(total_volume::VARCHAR, 'N/A') AS volume_text
    FROM {STORED_BARS} QUALIFY row_number() OVER ({BAR_WINDOW} DESC) = 1
"""


def selection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows and bars per symbol for the minimum, default and maximum lookback windows."""
    trades = read_capture(spark, data_dir, "trade_log")
    bars = read_capture(spark, data_dir, "bar_log")
    return dashboard.selection_counts(
        trades,
        bars,
        get_latest_time(trades, "received_at"),
        get_latest_time(bars, "written_at"),
    )


SELECTION_COUNTS_SQL = f"""
    WITH ages AS (
        SELECT symbol, true AS is_raw, (SELECT max(received_at) FROM trade_log) - event_time AS age FROM {TRADES}
        UNION SELECT symbol, false, (SELECT max(written_at) FROM bar_log) - window_start FROM bar_log
    )
    SELECT symbol, lookback_hours,
        count(*) FILTER (is_raw AND age <= to_hours(lookback_hours)) AS raw_rows,
        count(*) FILTER (NOT is_raw AND age <= to_hours(lookback_hours)) AS bar_rows
    FROM (SELECT *, unnest([1, 24, 48]) AS lookback_hours FROM ages WHERE symbol <> '') GROUP BY ALL
"""


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    symbol: str | None = None,
    hours: int | None = None,
) -> DataFrame:
    """Publish both chart series for every stored symbol and return their row counts and latest values."""
    trades = read_capture(spark, data_dir, "trade_log")
    bars = read_capture(spark, data_dir, "bar_log")
    selection = Selection(
        symbol, hours, None if hours is None else get_latest_time(trades, "received_at")
    )
    return Dashboard(spark, scratch_folder(spark, "dashboard")).refresh(
        trades, bars, selection
    )


DASHBOARD_REFRESH_SQL = f"""
    WITH prices AS (
        SELECT symbol, count(*) AS raw_rows, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
            last(price ORDER BY event_time) AS last_price
        FROM {RAW_ROWS} WHERE symbol <> '' GROUP BY symbol
    ), bars AS (
        SELECT *, count(*) OVER (PARTITION BY symbol) AS bar_rows FROM {STORED_BARS}
        QUALIFY row_number() OVER ({BAR_WINDOW} DESC) = 1
    )
    SELECT symbol, raw_rows, coalesce(bar_rows, 0) AS bar_rows, first_event_time, last_event_time, last_price,
        window_start, avg_price, price_change, total_volume
    FROM prices LEFT JOIN bars USING (symbol)
"""


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each symbol's prices to the first, last, lowest and highest points per 15-minute bucket."""
    return dashboard.downsample(read_capture(spark, data_dir, "trade_log"))


CHART_DOWNSAMPLE_SQL = f"""
    SELECT symbol, event_time, bucket_start, price,
        row_number() OVER (quarter ORDER BY event_time) = 1 AS is_first,
        row_number() OVER (quarter ORDER BY event_time DESC) = 1 AS is_last,
        row_number() OVER (quarter ORDER BY price, event_time) = 1 AS is_low,
        row_number() OVER (quarter ORDER BY price DESC, event_time) = 1 AS is_high
    FROM (SELECT *, {time_bucket("event_time", 900)} AS bucket_start FROM {RAW_ROWS} WHERE isfinite(price))
    WINDOW quarter AS (PARTITION BY symbol, bucket_start)
    QUALIFY is_first OR is_last OR is_low OR is_high
"""


def candles_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute, hourly and daily OHLC candles for each symbol."""
    return candles.build_candles(
        priced_trades(read_capture(spark, data_dir, "trade_log"))
    )


CANDLES_ROLLUP_SQL = " UNION ALL ".join(f"""
    SELECT symbol, {window_seconds} AS window_seconds, {time_bucket("event_time", window_seconds)} AS window_start,
        first(price ORDER BY event_time, write_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
        last(price ORDER BY event_time, write_id) AS close_price, avg(price) AS avg_price,
        sum(volume)::BIGINT AS total_volume, count(*) AS trades
    FROM {PRICED_TRADES} GROUP BY ALL
    """ for window_seconds in (60, 3600, 86400))


def bars_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps between stored bars at regular intervals, forward-filling the last price for up to one minute."""
    return candles.fill_gaps(
        priced_bar_series(read_capture(spark, data_dir, "bar_log"))
    )


BARS_GAP_FILL_SQL = f"""
    SELECT symbol, bar_start + to_seconds(age) AS window_start, avg_price,
        if(age = 0, total_volume, 0) AS total_volume, age::INT AS age_seconds
    FROM (
        SELECT *, unnest(range(0, 65, 5)) AS age
        FROM (SELECT *, window_start AS bar_start, lead(window_start) OVER ({BAR_WINDOW}) AS next_start FROM {PRICED_BARS})
    )
    WHERE age = 0 OR bar_start + to_seconds(age) < next_start
"""
