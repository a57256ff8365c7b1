"""Live views that accept arbitrarily late trades: running totals, revisable bars, a price board and alerts.

State is stored in keyed tables. A stateful operator would send all of a symbol's trades through
one task; instead, each batch is pre-aggregated in parallel and only the result is merged with
the state. Table writes are idempotent per batch and state is written last, so a batch replayed
after a failure reads the same state as its first attempt.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.prices import change_direction
from tickloom.functions.times import floor_time
from tickloom.functions.volumes import WIDE_VOLUME, try_cast_to_long, wide_sum
from tickloom.operators.anchors import anchor_changes
from tickloom.operators.bars import BAR_SECONDS, BAR_SUMS, bar_end, bar_sums, mean_price
from tickloom.operators.keyed import last_write_wins
from tickloom.operators.series import Series
from tickloom.operators.trades import (
    TRADE_ORDER,
    keyed_trades,
    group_by_window,
    priced_trades,
)
from tickloom.sources.commits import BatchId
from tickloom.sources.scratch import cached
from tickloom.sources.table import TableLayout, Table
from tickloom.streaming.runner import Run, for_each_batch, to_table

_TRADE_TYPE = "struct<event_time timestamp_ntz, write_id bigint, price double>"
_TRADE_WITH_VOLUME_TYPE = (
    "struct<event_time timestamp_ntz, write_id bigint, price double, volume bigint>"
)


class RunningTotals:
    """Cumulative trade count and volume per symbol, for each 5-second arrival-time interval with trades."""

    INTERVALS = TableLayout(
        f"symbol string, interval_start timestamp_ntz, interval_volume {WIDE_VOLUME}, "
        "cumulative_trades bigint, cumulative_volume bigint",
        key=["symbol", "interval_start"],
        version=["cumulative_trades"],
        combine={"interval_volume": "sum"},
        time="interval_start",
    )
    TOTALS = TableLayout(
        f"symbol string, trades bigint, volume {WIDE_VOLUME}",
        key=["symbol"],
        combine={"trades": "sum", "volume": "sum"},
    )

    def __init__(self, spark: SparkSession, path: str):
        self.intervals = Table.create(spark, f"{path}/intervals", self.INTERVALS)
        self.totals = Table.create(spark, f"{path}/totals", self.TOTALS)

    def start(self, log: DataFrame, run: Run) -> StreamingQuery:
        trades = keyed_trades(log).select("symbol", "received_at", "volume")
        return for_each_batch(trades, self._advance, self.totals, run)

    def read(self) -> DataFrame:
        return self.intervals.read().withColumn(
            "interval_volume", try_cast_to_long("interval_volume")
        )

    def _advance(self, trades: DataFrame, batch_id: BatchId) -> None:
        intervals = trades.groupBy(
            "symbol", floor_time("received_at", BAR_SECONDS).alias("interval_start")
        ).agg(
            F.count("*").alias("trades"),
            F.coalesce(wide_sum("volume"), F.lit(0)).alias("volume"),
        )
        # Skew is bounded: a symbol has at most one row per 5 seconds of the batch. Its stored totals
        # have a null interval_start, so they sort first.
        cumulative = (
            Window.partitionBy("symbol")
            .orderBy("interval_start")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        running_totals = intervals.unionByName(
            self.totals.read(), allowMissingColumns=True
        ).select(
            "symbol",
            "interval_start",
            F.col("volume").alias("interval_volume"),
            F.sum("trades").over(cumulative).alias("cumulative_trades"),
            try_cast_to_long(F.sum("volume").over(cumulative)).alias(
                "cumulative_volume"
            ),
        )
        batch_totals = intervals.groupBy("symbol").agg(
            F.sum("trades").alias("trades"), F.sum("volume").alias("volume")
        )
        with cached(intervals):
            self.intervals.write(
                running_totals.where(F.col("interval_start").isNotNull()), batch_id
            )
            self.totals.write(batch_totals, batch_id)


class LiveBars:
    """5-second bars that are never finalized: each batch merges its partial aggregates into the affected bars."""

    BARS = TableLayout(
        "symbol string, window_start timestamp_ntz, trades bigint, price_sum double, price_count bigint, "
        f"total_volume {WIDE_VOLUME}, opening {_TRADE_TYPE}, closing {_TRADE_TYPE}, batches bigint",
        key=["symbol", "window_start"],
        combine=dict.fromkeys([*BAR_SUMS, "batches"], "sum")
        | {"opening": "min", "closing": "max"},
        time="window_start",
    )

    def __init__(self, spark: SparkSession, path: str):
        self.bars = Table.create(spark, path, self.BARS)

    def start(self, log: DataFrame, run: Run) -> StreamingQuery:
        trades = keyed_trades(log).select("symbol", *TRADE_ORDER, "price", "volume")
        return to_table(trades, self.bars, run, self._shares)

    def read(self) -> DataFrame:
        """Return the current bars, with the number of batches that revised each one."""
        return self.bars.read().select(
            "symbol",
            "window_start",
            bar_end(),
            mean_price().alias("avg_price"),
            try_cast_to_long("total_volume").alias("total_volume"),
            (F.col("closing.price") - F.col("opening.price")).alias("price_change"),
            (F.col("batches") - 1).cast("int").alias("revisions"),
        )

    @staticmethod
    def _shares(trades: DataFrame) -> DataFrame:
        trade = F.struct(*TRADE_ORDER, "price")
        open_close = [F.min(trade).alias("opening"), F.max(trade).alias("closing")]
        return group_by_window(trades, BAR_SECONDS).agg(
            *bar_sums(), *open_close, F.lit(1).cast("bigint").alias("batches")
        )


class PriceBoard:
    """Latest price and tick direction per symbol by event time, regardless of arrival order."""

    BOARD = TableLayout(
        f"symbol string, latest {_TRADE_WITH_VOLUME_TYPE}, previous {_TRADE_WITH_VOLUME_TYPE}, trades bigint",
        key=["symbol"],
        version=["trades"],
    )

    def __init__(self, spark: SparkSession, path: str):
        self.board = Table.create(spark, path, self.BOARD)

    def start(self, log: DataFrame, run: Run) -> StreamingQuery:
        trades = priced_trades(log).select("symbol", *TRADE_ORDER, "price", "volume")
        return to_table(trades, self.board, run, self._changed_symbols)

    def read(self) -> DataFrame:
        return self.board.read().select(
            "symbol",
            "latest.event_time",
            "latest.price",
            "latest.volume",
            F.col("previous.price").alias("previous_price"),
            change_direction(F.col("latest.price") - F.col("previous.price")).alias(
                "direction"
            ),
            "trades",
        )

    def _changed_symbols(self, trades: DataFrame) -> DataFrame:
        counts = (
            trades.groupBy("symbol").count().join(self.board.read(), "symbol", "left")
        )
        total = F.col("count") + F.coalesce("trades", F.lit(0))
        stored_latest = counts.select(
            "symbol", F.inline(F.array("latest", "previous")), total.alias("trades")
        )
        batch_latest = last_write_wins(trades, ["symbol"], TRADE_ORDER, keep=2)
        # At most four candidates per symbol: two from the batch and two from the board.
        ranked = F.sort_array(
            F.collect_list(F.struct(*TRADE_ORDER, "price", "volume")), asc=False
        )
        by_symbol = stored_latest.unionByName(
            batch_latest, allowMissingColumns=True
        ).groupBy("symbol")
        return by_symbol.agg(
            ranked[0].alias("latest"),
            ranked[1].alias("previous"),
            F.max("trades").alias("trades"),
        )


class PriceAlerts:
    """Emit an alert when a price, in arrival order, moves at least ``threshold`` from the last alert's price."""

    ALERTS = TableLayout(
        "write_id bigint, symbol string, event_time timestamp_ntz, price double, anchor_price double, direction string",
        time="event_time",
    )
    ANCHORS = TableLayout(
        "symbol string, price double, commit_no bigint",
        key=["symbol"],
        version=["commit_no"],
    )

    def __init__(self, spark: SparkSession, path: str, threshold: float = 0.01):
        self.alerts = Table.create(spark, f"{path}/alerts", self.ALERTS)
        self.anchors = Table.create(spark, f"{path}/anchors", self.ANCHORS)
        self.threshold = threshold

    def start(self, log: DataFrame, run: Run) -> StreamingQuery:
        trades = priced_trades(log).select(
            "symbol", "received_at", *TRADE_ORDER, "price"
        )
        return for_each_batch(trades, self._watch, self.anchors, run)

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _watch(self, trades: DataFrame, batch_id: BatchId) -> None:
        # A stored anchor has a null received_at, so it sorts first and acts as its symbol's first trade.
        with_anchors = trades.unionByName(
            self.anchors.read().select("symbol", "price"), allowMissingColumns=True
        )
        series = Series.of(
            with_anchors, ["symbol"], ["received_at", "write_id"], like=trades
        )
        with cached(
            anchor_changes(series, self.threshold).where(F.col("write_id").isNotNull())
        ) as changes:
            direction = change_direction(F.col("price") - F.col("anchor_price"))
            new_alerts = changes.where(F.col("anchor_price").isNotNull()).withColumn(
                "direction", direction
            )
            self.alerts.write(new_alerts.select(*self.alerts.schema.names), batch_id)
            new_anchors = last_write_wins(changes, ["symbol"], series.order)
            new_anchors = new_anchors.withColumn(
                "commit_no", F.lit(self.anchors.log.latest().number).cast("bigint")
            )
            self.anchors.write(new_anchors.select(*self.anchors.schema.names), batch_id)
