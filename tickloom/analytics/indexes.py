"""Equal-weighted market indexes and each symbol's beta against its market.

One row per symbol gives much of the same information as all pairwise correlations, and scales to any market size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.analytics.quality import with_outliers
from tickloom.functions.times import HOUR, seconds
from tickloom.operators.series import Series, small_scans
from tickloom.operators.skew import lookup_join
from tickloom.operators.trades import TRADE_ORDER, group_by_window
from tickloom.sources.scratch import materialize

BASE_LEVEL = 100.0


def member_returns(trades: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute hourly close-to-close returns for symbols that have a market. Returns are not capped.

    The close is the hour's last price that is not an outlier relative to neighboring trades. ``had_stray`` flags hours
    that contain an outlier. An hour with only outliers has no close.
    """
    is_outlier = F.col("local_median").isNotNull()
    close = F.max_by("price", F.when(~is_outlier, F.struct(*TRADE_ORDER))).alias(
        "close"
    )
    with small_scans(trades):
        closes = group_by_window(with_outliers(trades), HOUR).agg(
            close, F.some(is_outlier).alias("had_stray")
        )
        closes = materialize(closes.dropna(subset="close"), "hourly-closes")
    series = Series.of(closes, ["symbol"], ["window_start"])
    lagged = series.with_previous(
        close_before="close", start_before="window_start"
    ).rows
    returns = lagged.where(
        F.col("start_before") + seconds(HOUR) == F.col("window_start")
    ).select(
        "symbol",
        F.col("window_start").alias("hour_start"),
        (F.col("close") / F.col("close_before") - 1).alias("hour_return"),
        "had_stray",
    )
    return returns.join(
        catalog.select("symbol", "market").where(F.col("market").isNotNull()), "symbol"
    )


def market_index(returns: DataFrame) -> DataFrame:
    """Compute the mean of the ``member_returns`` and the compounded index level per market and hour."""
    hourly_stats = returns.groupBy("market", "hour_start").agg(
        F.count("*").alias("members"),
        F.count_if("had_stray").alias("stray_members"),
        F.avg("hour_return").alias("index_return"),
    )
    # Window partitions stay small because a market has only one row per hour.
    growth = F.product(1 + F.col("index_return")).over(
        Window.partitionBy("market").orderBy("hour_start")
    )
    return hourly_stats.withColumn("index_level", BASE_LEVEL * growth)


def market_betas(returns: DataFrame, fewest_hours: int = 12) -> DataFrame:
    """Compute the beta and correlation of each symbol's ``member_returns`` against its market's leave-one-out mean.

    Excluding the symbol avoids self-correlation bias in small markets. Both metrics are null if the
    peer mean has zero variance; the correlation is also null if the symbol's returns do.
    """
    symbol_return = F.col("hour_return")
    returns = materialize(returns, "member-returns")
    market_totals = returns.groupBy("market", "hour_start").agg(
        F.sum(symbol_return).alias("total"), F.count("*").alias("members")
    )
    joined = lookup_join(returns, market_totals, ["market", "hour_start"]).where(
        F.col("members") > 1
    )
    peer_return = (F.col("total") - symbol_return) / (F.col("members") - 1)
    # Subtracting the symbol from the total leaves a rounding error far below any real price move.
    peer_stddev = F.when(F.stddev_pop(peer_return) > 1e-12, F.stddev_pop(peer_return))
    betas = joined.groupBy("symbol", "market").agg(
        F.count("*").alias("hours"),
        (F.covar_pop(symbol_return, peer_return) / peer_stddev**2).alias("beta"),
        F.try_divide(
            F.covar_pop(symbol_return, peer_return),
            peer_stddev * F.stddev_pop(symbol_return),
        ).alias("correlation"),
    )
    return betas.where(F.col("hours") >= fewest_hours)
