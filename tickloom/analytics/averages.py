"""Per-trade moving averages and running totals."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, epoch_micros
from tickloom.functions.volumes import WIDE_VOLUME, try_cast_to_long
from tickloom.operators.bars import BAR_SUMS, bar_sums, mean_price
from tickloom.operators.recurrence import ema_deviation, solve_recurrences
from tickloom.operators.series import RunningAggregate
from tickloom.operators.skew import HotKeys, salted_join
from tickloom.operators.trades import trade_date, trade_series

_TRADE_COLUMNS = ["write_id", "symbol", "event_time"]


def moving_average_by_count(trades: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute each symbol's average price over the current trade and the preceding ``window_size - 1`` trades."""

    def build_average_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - window_size, 0)
        return {
            "moving_avg": F.avg("price").over(frame),
            "prices_used": F.count("price").over(frame).cast("int"),
        }

    series = trade_series(trades.select(*_TRADE_COLUMNS, "price")).framed(
        build_average_columns, before=window_size - 1
    )
    return series.rows.select(*_TRADE_COLUMNS, "price", "moving_avg", "prices_used")


def moving_average_by_time(
    trades: DataFrame, window_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Compute each symbol's trade count, average price and volume over the trailing ``window_seconds``.

    Each window ends at the current trade and includes both bounds. Each window partition holds
    two window lengths of a symbol's data. Hot symbols are pre-aggregated by timestamp, which
    bounds the rows per window regardless of how often the symbol trades.
    """
    hot_keys = HotKeys.of(trades, ["symbol"])
    price = F.col("price")
    sum_inputs = dict(
        zip(
            BAR_SUMS,
            [
                F.lit(1),
                price,
                price.isNotNull().cast("int"),
                F.col("volume").cast(WIDE_VOLUME),
            ],
        )
    )
    rolling_sums = _compute_rolling_sums(
        trades.where(~hot_keys.match())
        .withColumns(sum_inputs)
        .select(*_TRADE_COLUMNS, *BAR_SUMS),
        window_seconds,
    )
    if hot_keys:
        hot_trades = trades.where(hot_keys.match())
        join_keys = ["symbol", "event_time"]
        hot_sums = _compute_rolling_sums(
            hot_trades.groupBy(*join_keys).agg(*bar_sums()), window_seconds
        )
        rolling_sums = rolling_sums.unionByName(
            salted_join(
                hot_trades.select(*_TRADE_COLUMNS), hot_sums, join_keys, "write_id"
            )
        )
    volume = try_cast_to_long("total_volume").alias("moving_volume")
    return rolling_sums.select(
        *_TRADE_COLUMNS, "trades", mean_price().alias("moving_avg"), volume
    )


def _compute_rolling_sums(df: DataFrame, window_seconds: int) -> DataFrame:
    """Replace each row's ``BAR_SUMS`` columns with their sums over the trailing window.

    A sliding frame would recompute the sum for every row, which is quadratic for a hot symbol.
    Instead, time is split into blocks of one window length. Each window is a suffix of one block
    plus a prefix of the next, and both are running sums. Nothing is subtracted, so a NaN or an
    extreme price affects only the windows that contain it.
    """
    # Emit each row twice at the same offset: once in its own block and once as a replica in the next.
    is_replica = F.col("is_echo")
    event_micros = epoch_micros(F.col("event_time"))
    window_micros = F.lit(window_seconds * 1_000_000)
    blocks_df = df.withColumns(
        {
            "offset": F.pmod(event_micros, window_micros),
            "block": event_micros - F.pmod(event_micros, window_micros),
        }
    )
    replicated_df = blocks_df.withColumn("is_echo", F.explode(F.lit([False, True])))
    replicated_df = replicated_df.withColumn(
        "block", F.col("block") + F.when(is_replica, window_micros).otherwise(0)
    )
    block_window = Window.partitionBy("block", "symbol")

    def build_rolling_sum(col_name: str) -> Column:
        prefix_sum = F.sum(F.when(~is_replica, F.col(col_name))).over(
            block_window.orderBy("offset")
        )
        suffix_sum = F.sum(F.when(is_replica, F.col(col_name))).over(
            block_window.orderBy(F.desc("offset"))
        )
        return F.coalesce(prefix_sum + suffix_sum, prefix_sum, suffix_sum)

    return (
        replicated_df.withColumns(
            {col_name: build_rolling_sum(col_name) for col_name in BAR_SUMS}
        )
        .where(~is_replica)
        .select(*df.columns)
    )


def cumulative_volume(trades: DataFrame) -> DataFrame:
    """Compute each trade's sequence number and its all-time and daily cumulative volume, per symbol."""
    series = trade_series(
        trades.select(*_TRADE_COLUMNS, "volume", trade_date())
    ).running(
        trade_no=RunningAggregate(F.lit(1)),
        cumulative_volume=RunningAggregate(F.col("volume")),
        day_volume=RunningAggregate(F.col("volume"), restart_on="trade_date"),
    )
    return series.rows.select(
        *_TRADE_COLUMNS, "trade_no", "cumulative_volume", "day_volume"
    )


def exponential_average(trades: DataFrame, span: int = 20) -> DataFrame:
    """Compute the per-trade exponential moving average (EMA) of each symbol's finite prices, seeded with its first price."""
    series = (
        trade_series(trades.select(*_TRADE_COLUMNS, "price"))
        .storing_hot_rows()
        .with_previous(previous_price="price")
    )
    deviation = ema_deviation(F.col("price") - F.col("previous_price"), 2 / (span + 1))
    return solve_recurrences(series, {"gap": deviation}, ["price"]).select(
        *_TRADE_COLUMNS, "price", (F.col("price") - F.col("gap")).alias("ema")
    )
