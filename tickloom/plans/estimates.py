"""Approximate counts and quantiles over the trade log."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import estimates
from tickloom.operators.trades import keyed_trades, priced_trades
from tickloom.sources.captures import read_capture
from tickloom.sources.scratch import materialize


def active_symbols_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols traded per hour and per day from materialized hourly sketches."""
    sketches = estimates.hourly_symbol_sketches(
        keyed_trades(read_capture(spark, data_dir, "trade_log"))
    )
    return estimates.estimate_active_symbols(materialize(sketches, "hourly-sketches"))


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's daily median, 5th and 95th percentile prices, which are robust to outlier ticks."""
    return estimates.price_quantiles(
        priced_trades(read_capture(spark, data_dir, "trade_log"))
    )


def arrival_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of the delay between a trade's event time and its arrival time."""
    return estimates.arrival_delay_quantiles(read_capture(spark, data_dir, "trade_log"))
