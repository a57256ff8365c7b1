"""Streaming views of trading activity by burst, market and symbol."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.volumes import try_cast_to_long
from tickloom.operators.trades import keyed_trades, priced_trades
from tickloom.sources.table import TableLayout, Table
from tickloom.streaming.runner import Run, to_parquet, to_table
from tickloom.streaming.windows import aggregate_symbol_activity, sessionize_trades


class TradingBursts:
    """Per-symbol trading bursts: session windows, each emitted once after a one-minute inactivity gap."""

    COLUMNS = (
        "symbol string, burst_start timestamp_ntz, burst_end timestamp_ntz, "
        "trades bigint, total_volume bigint, price_change double"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def start(self, trade_log: DataFrame, run: Run) -> StreamingQuery:
        return to_parquet(sessionize_trades(priced_trades(trade_log)), self.path, run)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.COLUMNS).parquet(self.path)


class MarketActivity:
    """Trade count, volume and turnover per market and currency for each finalized one-minute window.

    Each micro-batch reloads the catalog and joins it to the per-symbol aggregates rather than to the
    trades, so the join is small and has no hot key. All symbols share a watermark, so a window
    closes for all of them in the same micro-batch.
    """

    MINUTES = TableLayout(
        "market string, currency string, window_start timestamp_ntz, "
        "trades bigint, total_volume bigint, turnover double",
        time="window_start",
    )

    def __init__(
        self, spark: SparkSession, path: str, read_catalog: Callable[[], DataFrame]
    ):
        self.minutes = Table.create(spark, path, self.MINUTES)
        self.read_catalog = read_catalog

    def start(self, trade_log: DataFrame, run: Run) -> StreamingQuery:
        return to_table(
            aggregate_symbol_activity(keyed_trades(trade_log)),
            self.minutes,
            run,
            self._per_market,
        )

    def read(self) -> DataFrame:
        return self.minutes.read()

    def _per_market(self, symbol_activity: DataFrame) -> DataFrame:
        listings = self.read_catalog().select("symbol", "market", "currency")
        by_market = symbol_activity.join(listings, "symbol", "left").groupBy(
            "market", "currency", "window_start"
        )
        totals = by_market.agg(
            *[
                F.sum(name).alias(name)
                for name in ("trades", "total_volume", "turnover")
            ]
        )
        return totals.withColumn("total_volume", try_cast_to_long("total_volume"))


class HeavySymbols:
    """Approximate heavy hitters: symbols that may account for at least ``share`` of an arrival date's trades.

    Uses Misra-Gries summaries with a fixed number of ``counters``, merged as in Agarwal et al. (PODS 2012): sum the
    counts, then subtract the count at rank ``counters + 1`` from all of them. Each estimate undercounts by less than
    ``1 / counters`` of the day's trades, regardless of arrival order.
    """

    SUMMARIES = TableLayout(
        "arrival_date date, day_trades bigint, counters array<struct<trades bigint, symbol string>>",
        key=["arrival_date"],
        version=["day_trades"],
    )

    def __init__(
        self, spark: SparkSession, path: str, share: float = 0.01, counters: int = 400
    ):
        if counters * share <= 1:
            raise ValueError(
                f"{counters} counters cannot find the symbols with a share of {share}"
            )
        self.summaries = Table.create(spark, path, self.SUMMARIES)
        self.share, self.counters = share, counters

    def start(self, trade_log: DataFrame, run: Run) -> StreamingQuery:
        trades = keyed_trades(trade_log).select(
            F.col("received_at").cast("date").alias("arrival_date"), "symbol"
        )
        return to_table(trades, self.summaries, run, self._merged)

    def read(self) -> DataFrame:
        counters = self.summaries.read().select(
            "arrival_date", F.inline("counters"), "day_trades"
        )
        heavy_hitters = counters.where(
            F.col("trades") >= (self.share - 1 / self.counters) * F.col("day_trades")
        )
        return heavy_hitters.select(
            "arrival_date",
            "symbol",
            F.col("trades").alias("estimated_trades"),
            "day_trades",
        )

    def _merged(self, trades: DataFrame) -> DataFrame:
        """Return updated summaries for the arrival dates in a micro-batch."""
        daily = (
            trades.groupBy("arrival_date")
            .count()
            .join(self.summaries.read(), "arrival_date", "left")
        )
        daily = daily.withColumn(
            "day_trades", F.col("count") + F.coalesce("day_trades", F.lit(0))
        )
        counts = trades.withColumn("trades", F.lit(1)).unionByName(
            daily.select("arrival_date", F.inline("counters"))
        )
        counts = counts.groupBy("arrival_date", "symbol").agg(
            F.sum("trades").alias("trades")
        )

        date_window = Window.partitionBy("arrival_date")
        ranked = counts.withColumn(
            "place",
            F.row_number().over(date_window.orderBy(F.desc("trades"), "symbol")),
        )
        top_counts = ranked.where(F.col("place") <= self.counters + 1)
        decrement = F.max(
            F.when(F.col("place") > self.counters, F.col("trades")).otherwise(0)
        ).over(date_window)
        decremented = top_counts.withColumn("trades", F.col("trades") - decrement)
        counter = F.when(F.col("trades") > 0, F.struct("trades", "symbol"))
        merged = decremented.groupBy("arrival_date").agg(
            F.collect_list(counter).alias("counters")
        )
        return merged.join(daily.select("arrival_date", "day_trades"), "arrival_date")
