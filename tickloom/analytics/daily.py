"""Daily metrics per symbol, computed from trades with valid prices.

Each metric is pre-aggregated per slice of a symbol's history, then merged across the day's few slices.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, epoch_micros, floor_time
from tickloom.operators.series import SLICE
from tickloom.operators.trades import TRADE_ORDER, trade_date, trade_series

_DAILY_KEY = ["symbol", "trade_date"]


def weighted_prices(trades: DataFrame) -> DataFrame:
    """Compute the mean price weighted by positive volume (``vwap``) and by time until the day's next trade (``twap``)."""
    series = trade_series(
        trades.select("symbol", *TRADE_ORDER, "price", "volume", trade_date())
    )
    price, time = F.col("price"), F.col("micros")
    next_time = F.lead(time).over(
        Window.partitionBy(*_DAILY_KEY, SLICE).orderBy(*TRADE_ORDER)
    )
    volume = F.when(F.col("volume") > 0, F.col("volume").cast("double"))
    slice_stats = (
        series.deal(series.rows)
        .withColumn("micros", epoch_micros(F.col("event_time")))
        .withColumn("held", next_time - time)
        .groupBy(*_DAILY_KEY, SLICE)
        .agg(
            F.count("*").alias("trades"),
            F.sum(price * volume).alias("turnover"),
            F.sum(volume).alias("volume"),
            F.min(price).alias("low"),
            F.max(price).alias("high"),
            F.min(time).alias("first_time"),
            F.max(time).alias("last_time"),
            F.sum(price * F.col("held")).alias("held_value"),
            F.max(F.when(F.col("held").isNull(), price)).alias("last_price"),
        )
    )
    # Weight each slice's last price by the time until the next slice's first trade.
    slice_gap = F.lead("first_time").over(
        Window.partitionBy(*_DAILY_KEY).orderBy(SLICE)
    ) - F.col("last_time")
    time_weighted_sum = F.coalesce("held_value", F.lit(0.0)) + F.col(
        "last_price"
    ) * F.coalesce(slice_gap, F.lit(0))
    return (
        slice_stats.withColumn("held_value", time_weighted_sum)
        .groupBy(*_DAILY_KEY)
        .agg(
            F.sum("trades").alias("trades"),
            _clamped_mean_price(F.sum("turnover"), F.sum("volume")).alias("vwap"),
            _clamped_mean_price(
                F.sum("held_value"), F.max("last_time") - F.min("first_time")
            ).alias("twap"),
        )
    )


def _clamped_mean_price(weighted_sum: Column, total_weight: Column) -> Column:
    """Compute the weighted mean price, clamped so that rounding error cannot push it outside the low-high range."""
    return F.when(
        total_weight > 0,
        F.least(
            F.greatest(F.try_divide(weighted_sum, total_weight), F.min("low")),
            F.max("high"),
        ),
    )


def volatility_and_drawdown(trades: DataFrame) -> DataFrame:
    """Compute the realized volatility of minute closes and the maximum trade-level drawdown from the day's running high."""
    series = trade_series(trades.select("symbol", *TRADE_ORDER, "price", trade_date()))
    slice_window = Window.partitionBy(*_DAILY_KEY, SLICE).orderBy(*TRADE_ORDER)
    price = F.col("price")
    annotated = (
        series.deal(series.rows)
        .withColumn("minute", floor_time("event_time", MINUTE))
        .withColumns(
            {
                "fall": 1
                - price
                / F.max(price).over(
                    slice_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "close": F.when(
                    ~F.lead("minute").over(slice_window).eqNullSafe(F.col("minute")),
                    price,
                ),
            }
        )
    )
    partial_aggs = annotated.groupBy(*_DAILY_KEY, SLICE, "minute").agg(
        F.max("fall").alias("fall"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max("close").alias("close"),
    )
    day_window = Window.partitionBy(*_DAILY_KEY).orderBy("minute", SLICE)
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    partial_aggs = partial_aggs.withColumns(
        {
            "fall": F.greatest(
                "fall", 1 - F.col("low") / F.max("high").over(preceding_window)
            ),
            "close": F.when(
                ~F.lead("minute").over(day_window).eqNullSafe(F.col("minute")),
                F.col("close"),
            ),
        }
    )
    log_return = F.log(
        F.col("close") / F.last("close", ignorenulls=True).over(preceding_window)
    )
    return (
        partial_aggs.withColumn("log_return", log_return)
        .groupBy(*_DAILY_KEY)
        .agg(
            F.count("log_return").alias("return_count"),
            F.sqrt(F.sum(F.col("log_return") * F.col("log_return"))).alias(
                "realized_volatility"
            ),
            F.max("fall").alias("max_drawdown"),
        )
    )
