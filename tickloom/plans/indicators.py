"""Moving averages, trend and momentum indicators over each symbol's trades and bars."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import averages, daily, momentum, trends
from tickloom.operators.bars import priced_bar_series
from tickloom.operators.series import Series
from tickloom.operators.trades import keyed_trades, priced_trades
from tickloom.plans.shared_sql import (
    BAR_WINDOW,
    TRADE_WINDOW,
    PRICED_BARS,
    PRICED_TRADES,
    TRADES,
    bars_sql,
)
from tickloom.sources.captures import read_capture

_BY_DAY_SQL = "PARTITION BY symbol, event_time::DATE ORDER BY event_time, write_id"


def _bars(spark: SparkSession, data_dir: str) -> Series:
    return priced_bar_series(read_capture(spark, data_dir, "bar_log"))


def moving_average_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's 20-trade moving average price at every trade."""
    return averages.moving_average_by_count(
        keyed_trades(read_capture(spark, data_dir, "trade_log"))
    )


MOVING_AVERAGE_TRADES_SQL = f"""
    SELECT write_id, symbol, event_time, price, avg(price) OVER recent AS moving_avg,
        (count(price) OVER recent)::INT AS prices_used
    FROM {TRADES} WINDOW recent AS ({TRADE_WINDOW} ROWS 19 PRECEDING)
"""


def moving_average_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's average price and total volume over a trailing five-minute window at every trade."""
    return averages.moving_average_by_time(
        keyed_trades(read_capture(spark, data_dir, "trade_log"))
    )


MOVING_AVERAGE_TIME_SQL = f"""
    SELECT write_id, symbol, event_time, count(*) OVER recent AS trades, avg(price) OVER recent AS moving_avg,
        (sum(volume) OVER recent)::BIGINT AS moving_volume
    FROM {TRADES} WINDOW recent AS (PARTITION BY symbol ORDER BY event_time RANGE INTERVAL 5 MINUTE PRECEDING)
"""


def cumulative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's all-time and intraday cumulative volume at every trade."""
    return averages.cumulative_volume(
        keyed_trades(read_capture(spark, data_dir, "trade_log"))
    )


CUMULATIVE_VOLUME_SQL = f"""
    SELECT write_id, symbol, event_time, row_number() OVER ({TRADE_WINDOW}) AS trade_no,
        (sum(volume) OVER ({TRADE_WINDOW}))::BIGINT AS cumulative_volume,
        (sum(volume) OVER ({_BY_DAY_SQL}))::BIGINT AS day_volume
    FROM {TRADES}
"""


def trade_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's exponential moving average (EMA) price at every trade, with a span of 20 trades."""
    return averages.exponential_average(
        priced_trades(read_capture(spark, data_dir, "trade_log"))
    )


TRADE_EMA_SQL = f"""
    WITH RECURSIVE trades AS MATERIALIZED (SELECT *, row_number() OVER ({TRADE_WINDOW}) AS n FROM {PRICED_TRADES}),
    walk AS (
        SELECT *, price AS ema FROM trades WHERE n = 1
        UNION ALL
        SELECT trades.*, 2 / 21 * trades.price + 19 / 21 * ema
        FROM walk JOIN trades ON trades.symbol = walk.symbol AND trades.n = walk.n + 1
    )
    SELECT write_id, symbol, event_time, price, ema FROM walk
"""


def daily_vwap_twap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily volume-weighted (VWAP) and time-weighted (TWAP) average prices."""
    return daily.weighted_prices(
        priced_trades(read_capture(spark, data_dir, "trade_log"))
    )


DAILY_VWAP_TWAP_SQL = f"""
    SELECT symbol, event_time::DATE AS trade_date, count(*) AS trades,
        sum(price * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS vwap,
        sum(price * held) / nullif(sum(held), 0) AS twap
    FROM (SELECT *, lead(epoch_us(event_time)) OVER ({_BY_DAY_SQL}) - epoch_us(event_time) AS held FROM {PRICED_TRADES})
    GROUP BY ALL
"""


def daily_volatility_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility and maximum intraday drawdown."""
    return daily.volatility_and_drawdown(
        priced_trades(read_capture(spark, data_dir, "trade_log"))
    )


DAILY_VOLATILITY_DRAWDOWN_SQL = f"""
    WITH returns AS (
        SELECT symbol, window_start::DATE AS trade_date,
            ln(close_price / lag(close_price) OVER (PARTITION BY symbol, trade_date ORDER BY window_start)) AS value
        FROM {bars_sql(PRICED_TRADES, "event_time, write_id", 60)}
    ), falls AS (
        SELECT symbol, event_time::DATE AS trade_date, 1 - price / max(price) OVER ({_BY_DAY_SQL}) AS fall
        FROM {PRICED_TRADES}
    )
    SELECT * FROM (
        SELECT symbol, trade_date, count(value) AS return_count, sqrt(sum(value * value)) AS realized_volatility
        FROM returns GROUP BY ALL
    ) JOIN (SELECT symbol, trade_date, max(fall) AS max_drawdown FROM falls GROUP BY ALL) USING (symbol, trade_date)
"""


def window_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the direction and size of each stored bar's price change from the previous bar."""
    return trends.bar_trend(_bars(spark, data_dir))


WINDOW_TREND_SQL = f"""
    SELECT symbol, window_start, avg_price, lag(window_start) OVER bars AS previous_start,
        avg_price - lag(avg_price) OVER bars AS avg_change,
        100 * avg_change::DOUBLE / nullif(lag(avg_price) OVER bars, 0)::DOUBLE AS change_pct,
        ['down', 'flat', 'up'][sign(avg_change) + 2] AS direction
    FROM {PRICED_BARS} WINDOW bars AS ({BAR_WINDOW})
"""


def trend_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's runs of at least three consecutive rising bars or three consecutive falling bars."""
    return trends.trend_runs(_bars(spark, data_dir))


TREND_RUNS_SQL = f"""
    SELECT symbol, min(previous_start) AS run_start, max(window_start) AS run_end, direction, count(*) AS step_count,
        arg_min(avg_price - avg_change, window_start) AS start_price, arg_max(avg_price, window_start) AS end_price
    FROM (
        SELECT *, row_number() OVER ({BAR_WINDOW})
            - row_number() OVER (PARTITION BY symbol, direction ORDER BY window_start) AS run
        FROM ({WINDOW_TREND_SQL})
    )
    WHERE direction <> 'flat' GROUP BY symbol, direction, run HAVING step_count >= 3
"""


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bars where a symbol's 5-bar moving average crosses its 20-bar moving average."""
    return trends.detect_crossovers(_bars(spark, data_dir))


MOVING_AVERAGE_CROSSOVERS_SQL = f"""
    SELECT symbol, window_start, if(4 * fast > slow, 'up', 'down') AS direction,
        fast::DOUBLE / 5 AS fast_avg, slow::DOUBLE / 20 AS slow_avg
    FROM (
        SELECT *, sum(avg_price) OVER ({BAR_WINDOW} ROWS 4 PRECEDING) AS fast,
            sum(avg_price) OVER ({BAR_WINDOW} ROWS 19 PRECEDING) AS slow
        FROM {PRICED_BARS}
    )
    WHERE bar_no >= 20 AND 4 * fast <> slow QUALIFY direction <> lag(direction) OVER ({BAR_WINDOW})
"""


def volatility_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's Bollinger Bands (20 bars, two standard deviations) and flag breakouts."""
    return trends.volatility_bands(_bars(spark, data_dir))


VOLATILITY_BANDS_SQL = f"""
    SELECT symbol, window_start, avg(avg_price::DOUBLE) OVER recent AS middle_band,
        middle_band + 2 * stddev_pop(avg_price::DOUBLE) OVER recent AS upper_band,
        middle_band - 2 * stddev_pop(avg_price::DOUBLE) OVER recent AS lower_band,
        CASE WHEN avg_price - upper_band > 1e-6 * abs(middle_band) THEN 'above'
            WHEN lower_band - avg_price > 1e-6 * abs(middle_band) THEN 'below' ELSE 'inside' END AS breakout
    FROM {PRICED_BARS} WINDOW recent AS ({BAR_WINDOW} ROWS 19 PRECEDING) QUALIFY bar_no >= 20
"""


def trend_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's swing highs and lows, confirmed by a reversal of at least 1%."""
    return trends.detect_swings(_bars(spark, data_dir))


TREND_SWINGS_SQL = f"""
    WITH RECURSIVE bars AS MATERIALIZED (
        SELECT symbol, row_number() OVER ({BAR_WINDOW}) AS bar_no, struct_pack(window_start, avg_price) AS bar
        FROM {PRICED_BARS} WHERE avg_price > 0
    ), walk AS (
        SELECT symbol, bar_no, bar, bar AS high, bar AS low, NULL::VARCHAR AS kind, bar AS extreme
        FROM bars WHERE bar_no = 1
        UNION ALL
        SELECT symbol, bar_no, bar,
            CASE WHEN kind = 'peak' THEN NULL WHEN kind = 'trough' OR bar.avg_price > high.avg_price THEN bar
                ELSE high END,
            CASE WHEN kind = 'trough' THEN NULL WHEN kind = 'peak' OR bar.avg_price < low.avg_price THEN bar
                ELSE low END,
            kind, if(kind = 'peak', high, low)
        FROM (
            SELECT bars.*, high, low,
                CASE WHEN 100 * bars.bar.avg_price <= 99 * high.avg_price THEN 'peak'
                    WHEN 100 * bars.bar.avg_price >= 101 * low.avg_price THEN 'trough' END AS kind
            FROM walk JOIN bars ON bars.symbol = walk.symbol AND bars.bar_no = walk.bar_no + 1
        )
    )
    SELECT symbol, extreme.window_start, extreme.avg_price, kind, bar.window_start AS confirmed_at
    FROM walk WHERE kind IS NOT NULL
"""


def bar_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fast and slow EMAs, MACD and signal line over each symbol's bars."""
    return momentum.macd(_bars(spark, data_dir))


BAR_MACD_SQL = f"""
    WITH RECURSIVE bars AS MATERIALIZED (
        SELECT symbol, window_start, bar_no, avg_price::DOUBLE AS price FROM {PRICED_BARS}
    ), walk AS (
        SELECT *, price AS fast_ema, price AS slow_ema, 0::DOUBLE AS signal_line FROM bars WHERE bar_no = 1
        UNION ALL
        SELECT bars.*, fast_ema + 2 / 13 * (bars.price - fast_ema) AS fast,
            slow_ema + 2 / 27 * (bars.price - slow_ema) AS slow, signal_line + 2 / 10 * (fast - slow - signal_line)
        FROM walk JOIN bars ON bars.symbol = walk.symbol AND bars.bar_no = walk.bar_no + 1
    )
    SELECT symbol, window_start, fast_ema, slow_ema, fast_ema - slow_ema AS macd, signal_line FROM walk
"""


def bar_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's 14-bar relative strength index (RSI)."""
    return momentum.relative_strength_index(_bars(spark, data_dir))


BAR_RSI_SQL = f"""
    WITH RECURSIVE bars AS MATERIALIZED (
        SELECT symbol, window_start, bar_no, (avg_price - lag(avg_price) OVER ({BAR_WINDOW}))::DOUBLE AS change
        FROM {PRICED_BARS}
    ), walk AS (
        SELECT symbol, max(window_start) AS window_start, max(bar_no) AS bar_no,
            avg(greatest(change, 0)) AS gain, avg(greatest(-change, 0)) AS loss
        FROM bars WHERE bar_no BETWEEN 2 AND 15 GROUP BY symbol HAVING count(*) = 14
        UNION ALL
        SELECT bars.symbol, bars.window_start, bars.bar_no,
            (13 * gain + greatest(change, 0)) / 14, (13 * loss + greatest(-change, 0)) / 14
        FROM walk JOIN bars ON bars.symbol = walk.symbol AND bars.bar_no = walk.bar_no + 1
    )
    SELECT symbol, window_start, if(gain + loss = 0, 50, 100 * gain / (gain + loss)) AS rsi FROM walk
"""
