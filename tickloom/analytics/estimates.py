"""Approximate distinct counts and quantiles from mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, elapsed_ms, floor_time
from tickloom.operators.trades import trade_date

# 2 ** 14 registers give a standard error of 0.8 percent in 16 kB.
_HLL_LG_CONFIG_K = 14


def hourly_symbol_sketches(trades: DataFrame) -> DataFrame:
    """Compute the trade count and a HyperLogLog sketch of the symbols per clock hour."""
    # Hash the symbol first because the sketch ignores empty strings.
    return trades.groupBy(floor_time("event_time", HOUR).alias("hour_start")).agg(
        F.count("*").alias("trades"),
        F.hll_sketch_agg(F.xxhash64("symbol"), _HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_active_symbols(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct symbols traded per hour and per day, using only the hourly sketches."""
    hour = F.col("hour_start")
    periods = F.create_map(
        F.lit("hour"), hour, F.lit("day"), hour.cast("date").cast("timestamp_ntz")
    )
    return (
        sketches.select(
            F.explode(periods).alias("grain", "period_start"), "trades", "sketch"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("trades").alias("trades"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_symbols"),
        )
    )


def price_quantiles(trades: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate each symbol's daily p5, p50 and p95 price, with a relative rank error of at most ``1 / accuracy``."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    daily_stats = trades.groupBy("symbol", trade_date()).agg(
        F.count("*").alias("trades"),
        F.percentile_approx("price", list(quantiles.values()), accuracy).alias(
            "quantiles"
        ),
    )
    return _with_quantile_columns(daily_stats, list(quantiles))


def arrival_delay_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate arrival delay percentiles and count trades delayed by more than 10 seconds, per hour of arrival."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    delays = df.where(F.col("event_time").isNotNull()).select(
        floor_time("received_at", HOUR).alias("hour_start"),
        elapsed_ms(F.col("event_time"), F.col("received_at")).alias("delay"),
    )
    hourly_stats = delays.groupBy("hour_start").agg(
        F.count("*").alias("trades"),
        F.count_if(F.col("delay") > 10_000).alias("over_10s"),
        F.percentile_approx("delay", list(quantiles.values()), accuracy).alias(
            "quantiles"
        ),
    )
    return _with_quantile_columns(hourly_stats, list(quantiles))


def _with_quantile_columns(df: DataFrame, names: list[str]) -> DataFrame:
    return df.withColumns(
        {name: F.col("quantiles")[index] for index, name in enumerate(names)}
    ).drop("quantiles")
