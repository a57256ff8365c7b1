"""Queries that fit models to the captured trades and bars."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics.backtests import crossover_backtest
from tickloom.models import (
    anomalies,
    clusters,
    direction,
    forecasts,
    regimes,
    volatility,
)
from tickloom.operators.bars import priced_bar_series, stored_bars
from tickloom.operators.trades import priced_trades
from tickloom.plans.shared_sql import BAR_WINDOW, PRICED_BARS, PRICED_TRADES, bars_sql
from tickloom.sources.captures import read_capture
from tickloom.sources.scratch import materialize, scratch_folder

# Default train/holdout split: models are trained on data before this date and scored on the rest.
HOLDOUT_START = "2024-03-08"
# The stored bars end earlier, so the backtest uses an earlier train/test split.
BACKTEST_START = "2024-03-05"


def _read_priced_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return priced_trades(read_capture(spark, data_dir, "trade_log"))


def return_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(1) model to each symbol's one-minute returns and forecast the next close."""
    return forecasts.autoregression(_read_priced_trades(spark, data_dir))


RETURN_AUTOREGRESSION_SQL = f"""
    WITH returns AS (
        SELECT *, ln(close_price / lag(close_price) OVER ({BAR_WINDOW})) AS later
        FROM {bars_sql(PRICED_TRADES, "event_time, write_id", 60)}
    )
    SELECT symbol, count(*) AS pair_count, regr_intercept(later, earlier) AS intercept,
        regr_slope(later, earlier) AS slope,
        arg_max(close_price, window_start) * exp(intercept + slope * arg_max(later, window_start)) AS forecast_price
    FROM (SELECT *, lag(later) OVER ({BAR_WINDOW}) AS earlier FROM returns)
    WHERE earlier IS NOT NULL GROUP BY symbol HAVING pair_count >= 30 AND min(earlier) < max(earlier)
"""


def smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's next bar price by exponential smoothing, using the best-fitting smoothing factor."""
    return forecasts.exponential_smoothing(
        priced_bar_series(read_capture(spark, data_dir, "bar_log"))
    )


SMOOTHING_FORECAST_SQL = f"""
    WITH histories AS (
        SELECT symbol, count(*) AS bars, unnest(range(1, 11)) / 10 AS alpha,
            list([avg_price::DOUBLE, 0] ORDER BY window_start) AS prices
        FROM {PRICED_BARS} GROUP BY symbol HAVING bars >= 20
    ), trials AS (
        SELECT symbol, bars, alpha, sqrt(outcome[2] / (bars - 1)) AS rmse, outcome[1] AS level
        FROM (
            SELECT *, list_reduce(
                prices,
                lambda so_far, bar: [so_far[1] + alpha * (bar[1] - so_far[1]), so_far[2] + (bar[1] - so_far[1]) ** 2]
            ) AS outcome
            FROM histories
        )
    )
    SELECT symbol, bars, alpha, rmse, naive_rmse, level AS forecast_price
    FROM (
        SELECT *, arg_max(rmse, alpha) OVER (PARTITION BY symbol) AS naive_rmse FROM trials
        QUALIFY rmse <= min(rmse) OVER (PARTITION BY symbol) * (1 + 1e-9)
    )
    QUALIFY alpha = min(alpha) OVER (PARTITION BY symbol)
"""


def direction_classifier(
    spark: SparkSession, data_dir: str, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Train and save a classifier for whether the next 5-second window closes higher, then score the holdout set."""
    features_df = materialize(
        direction.window_features(_read_priced_trades(spark, data_dir)),
        "window-features",
    )
    model_path = f"{scratch_folder(spark, 'direction')}/model"
    direction.train(features_df, holdout_start, model_path)
    return direction.score(features_df, holdout_start, model_path)


def volatility_forecast(
    spark: SparkSession, data_dir: str, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Train and save a model that bounds a symbol's next one-minute move, then score the holdout set."""
    features_df = materialize(
        volatility.minute_features(_read_priced_trades(spark, data_dir)),
        "minute-features",
    )
    model_path = f"{scratch_folder(spark, 'volatility')}/model"
    volatility.train(features_df, holdout_start, model_path)
    return volatility.score(features_df, holdout_start, model_path)


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into five clusters by trading behaviour, for use in watchlists."""
    return clusters.cluster_symbols(
        clusters.symbol_profiles(_read_priced_trades(spark, data_dir))
    )


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each stored bar's price change, volume and time of day are for its symbol."""
    return anomalies.anomaly_scores(
        stored_bars(read_capture(spark, data_dir, "bar_log"))
    )


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each minute of each market as calm, trending or turbulent using a hidden Markov model."""
    return regimes.detect_market_regimes(
        _read_priced_trades(spark, data_dir),
        read_capture(spark, data_dir, "symbol_catalog"),
    )


def strategy_backtest(
    spark: SparkSession, data_dir: str, test_from: str = BACKTEST_START
) -> DataFrame:
    """Select each symbol's best in-sample moving-average crossover and compare it to buy-and-hold out of sample."""
    return crossover_backtest(
        priced_bar_series(read_capture(spark, data_dir, "bar_log")), test_from
    )


STRATEGY_BACKTEST_SQL = f"""
    WITH steps AS (
        SELECT symbol, list(avg_price) OVER ({BAR_WINDOW} ROWS 49 PRECEDING) AS recent,
            ln(lead(avg_price::DOUBLE) OVER ({BAR_WINDOW}) / avg_price::DOUBLE) AS earned,
            lead(window_start) OVER ({BAR_WINDOW}) >= '{BACKTEST_START}' AS is_test
        FROM {PRICED_BARS} WHERE avg_price > 0 QUALIFY earned IS NOT NULL
    ), trials AS (
        SELECT symbol, fast_bars, slow_bars, sum(if(held AND NOT is_test, earned, 0)) AS train_return,
            count(*) FILTER (held AND is_test) AS held_steps, sum(if(held AND is_test, earned, 0)) AS test_return,
            sum(if(is_test, earned, 0)) AS hold_return
        FROM (
            SELECT *, len(recent) >= slow_bars
                AND list_sum(recent[-fast_bars:]) * slow_bars > list_sum(recent[-slow_bars:]) * fast_bars AS held
            FROM steps, unnest([2, 5, 10]) AS fast (fast_bars), unnest([20, 50]) AS slow (slow_bars)
        )
        GROUP BY 1, 2, 3 HAVING count(*) FILTER (NOT is_test) >= 20
    )
    FROM (FROM trials QUALIFY train_return >= max(train_return) OVER (PARTITION BY symbol) - 1e-9)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY slow_bars, fast_bars) = 1
"""
