"""Cross-symbol analytics: market breadth, hourly top movers, volume spikes and order flow."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, HOUR, MINUTE, seconds
from tickloom.functions.volumes import try_cast_to_long, wide_sum
from tickloom.operators.series import RunningAggregate, Series
from tickloom.operators.skew import lookup_join
from tickloom.operators.trades import (
    TRADE_ORDER,
    first_price,
    last_price,
    group_by_window,
    trade_series,
)
from tickloom.sources.scratch import materialize


def hourly_moves(trades: DataFrame) -> DataFrame:
    """Return each symbol's first price, last price and trade count per clock hour."""
    return group_by_window(trades, HOUR, "hour_start").agg(
        first_price().alias("first_price"),
        last_price().alias("last_price"),
        F.count("*").alias("trades"),
    )


def market_breadth(trades: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count advancing, declining and unchanged symbols per market and hour, and compute their exact median return.

    The median is selected by rank, so no task has to hold all the returns of a large market.
    """
    open_price = F.col("first_price")
    close_price = F.col("last_price")
    moves = hourly_moves(trades).join(
        catalog.select("symbol", "market"), "symbol", "left"
    )
    # Wrap the join key in a struct so that a null market still matches.
    moves = moves.select(
        F.struct("market", "hour_start").alias("group"),
        "symbol",
        (close_price / open_price - 1).alias("hour_return"),
        F.signum(close_price - open_price).alias("sign"),
    )
    moves = materialize(moves, "hourly-moves")
    sign = F.col("sign")
    breadth_counts = moves.groupBy("group").agg(
        F.count_if(sign > 0).alias("advancers"),
        F.count_if(sign < 0).alias("decliners"),
        F.count_if(sign == 0).alias("unchanged"),
    )
    ranked = (
        Series.of(moves, ["group"], ["hour_return", "symbol"]).numbered("rank").rows
    )
    group_size = F.col("advancers") + F.col("decliners") + F.col("unchanged")
    median_rows = lookup_join(ranked, breadth_counts, ["group"]).where(
        (2 * F.col("rank")).between(group_size, group_size + 2)
    )
    return median_rows.groupBy(
        "group.market", "group.hour_start", "advancers", "decliners", "unchanged"
    ).agg(F.avg("hour_return").alias("median_return"))


def top_movers(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each hour's ``top_n`` gainers, losers and most traded symbols. Each task ranks its rows locally first."""
    ratio = F.col("price_ratio")
    scores = F.create_map(
        *(F.lit("gainers"), F.when(ratio > 1, ratio)),
        *(F.lit("losers"), F.when(ratio < 1, -ratio)),
        *(F.lit("active"), F.col("trades").cast("double")),
    )
    moves = hourly_moves(trades).withColumn(
        "price_ratio", F.col("last_price") / F.col("first_price")
    )
    entries = moves.select("*", F.explode(scores).alias("board", "score")).where(
        F.col("score").isNotNull()
    )
    rank = F.row_number().over(
        Window.partitionBy("hour_start", "board").orderBy(F.desc("score"), "symbol")
    )
    ranked = entries.select(
        "hour_start", "board", rank.alias("place"), "symbol", ratio, "trades"
    )
    return ranked.where(F.col("place") <= top_n)


def volume_spikes(
    trades: DataFrame,
    factor: int = 5,
    lookback_minutes: int = 60,
    min_active_minutes: int = 5,
) -> DataFrame:
    """Find minutes whose volume exceeds ``factor`` times the mean of active minutes in the prior ``lookback_minutes``.

    Only positive volumes count, and a baseline requires at least ``min_active_minutes`` active minutes.
    """
    if not 0 < lookback_minutes * MINUTE <= DAY:
        raise ValueError(
            f"the baseline must be between a minute and a day long, not {lookback_minutes} minutes"
        )
    start = F.col("minute_start")
    volume = F.col("minute_volume")
    trades_with_volume = trades.where(F.col("volume") > 0)
    minute_volumes = group_by_window(trades_with_volume, MINUTE, "minute_start").agg(
        wide_sum("volume").alias("minute_volume")
    )
    # Partition by symbol and day, replicating the previous day's last minutes to cover the lookback.
    days = F.array_distinct(
        F.array(
            start.cast("date"),
            (start + seconds(lookback_minutes * MINUTE)).cast("date"),
        )
    )
    minute_no = (
        (start - F.col("day").cast("timestamp_ntz")).cast("interval minute").cast("int")
    )
    replicated = minute_volumes.withColumn("day", F.explode(days)).withColumn(
        "minute_no", minute_no
    )
    baseline_window = (
        Window.partitionBy("symbol", "day")
        .orderBy("minute_no")
        .rangeBetween(-lookback_minutes, -1)
    )
    with_baseline = replicated.withColumns(
        {
            "baseline_minutes": F.count("*").over(baseline_window).cast("int"),
            "baseline_sum": F.sum(volume).over(baseline_window),
        }
    )
    baseline_count = F.col("baseline_minutes")
    baseline_sum = F.col("baseline_sum")
    is_spike = (baseline_count >= min_active_minutes) & (
        volume * baseline_count > baseline_sum * factor
    )
    baseline_volume = (baseline_sum.cast("double") / baseline_count).alias(
        "baseline_volume"
    )
    return with_baseline.where((F.col("minute_no") >= 0) & is_spike).select(
        "symbol",
        start,
        try_cast_to_long(volume).alias("minute_volume"),
        baseline_count,
        baseline_volume,
    )


def order_flow(trades: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Sum positive buyer- and seller-initiated volume per symbol and window, with their ``imbalance`` from -1 to 1.

    Trades are classified by the tick rule (Lee and Ready, 1991): a buy if the price last moved up,
    a sell if it last moved down, and unclassified before a symbol's first price change.
    """
    series = trade_series(
        trades.select("symbol", *TRADE_ORDER, "price", "volume")
    ).storing_hot_rows()
    series = series.with_previous(before="price")
    price = F.col("price")
    prev_price = F.col("before")
    classified = series.running(
        is_up=RunningAggregate(F.when(price != prev_price, price > prev_price), "last")
    ).rows

    def sum_volume_where(condition: Column) -> Column:
        return wide_sum(
            F.when(condition & (F.col("volume") > 0), F.col("volume")).otherwise(0)
        )

    is_up = F.col("is_up")
    buy_volume = sum_volume_where(is_up)
    sell_volume = sum_volume_where(~is_up)
    flows = group_by_window(classified, window_seconds).agg(
        try_cast_to_long(buy_volume).alias("buy_volume"),
        try_cast_to_long(sell_volume).alias("sell_volume"),
        try_cast_to_long(sum_volume_where(is_up.isNull())).alias("unsided_volume"),
        F.try_divide(
            (buy_volume - sell_volume).cast("double"),
            (buy_volume + sell_volume).cast("double"),
        ).alias("imbalance"),
    )
    return flows.select("symbol", "window_start", *flows.columns[2:])
