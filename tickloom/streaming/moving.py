"""Each symbol's moving average and running totals, published every five seconds of event time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import MINUTE, epoch_ms
from tickloom.functions.volumes import WIDE_VOLUME, try_cast_to_long
from tickloom.operators.bars import BAR_SECONDS, bar_end
from tickloom.operators.trades import keyed_trades
from tickloom.sources.commits import BatchId
from tickloom.sources.scratch import materialize
from tickloom.sources.table import TableLayout, Table
from tickloom.streaming.runner import Run, for_each_batch
from tickloom.streaming.windows import aggregate_bar_sums


class MovingTotals:
    """One row per symbol and closed, non-empty 5-second window, with the mean price over the last ``span`` seconds.

    The state store holds only open windows. Windows close in event-time order, so the only other state needed is
    one table row per symbol with its totals and the price sums of its most recent windows.
    """

    WINDOWS = TableLayout(
        "symbol string, window_start timestamp_ntz, window_end timestamp_ntz, "
        "moving_avg double, cumulative_trades bigint, cumulative_volume bigint",
        time="window_start",
    )
    PAST = TableLayout(
        f"symbol string, trades bigint, total_volume {WIDE_VOLUME}, "
        "recent array<struct<start_ms bigint, price_sum double, price_count bigint>>",
        key=["symbol"],
        version=["trades"],
    )

    def __init__(self, spark: SparkSession, path: str, span: int = MINUTE):
        if span <= 0 or span % BAR_SECONDS:
            raise ValueError(
                f"the span must be a multiple of {BAR_SECONDS} seconds, not {span}"
            )
        self.windows = Table.create(spark, f"{path}/windows", self.WINDOWS)
        self.past = Table.create(spark, f"{path}/past", self.PAST)
        self.reach_ms = (span - BAR_SECONDS) * 1_000

    def start(self, log: DataFrame, run: Run) -> StreamingQuery:
        return for_each_batch(
            aggregate_bar_sums(keyed_trades(log)), self._advance, self.past, run
        )

    def read(self) -> DataFrame:
        return self.windows.read()

    def _advance(self, closed_df: DataFrame, batch_id: BatchId) -> None:
        closed_df = materialize(
            closed_df.withColumn("start_ms", epoch_ms(F.col("window_start"))),
            "closed-windows",
        )
        if closed_df.isEmpty():
            return
        state_df = self.past.read().join(
            closed_df.select("symbol").distinct(), "symbol"
        )
        # Skew is bounded to one row per symbol per 5 seconds. Stored totals have a null start_ms, so they sort first.
        combined = closed_df
        for stored_df in (
            state_df.drop("recent"),
            state_df.select("symbol", F.inline("recent")),
        ):
            combined = combined.unionByName(stored_df, allowMissingColumns=True)
        by_symbol = Window.partitionBy("symbol")
        cumulative = by_symbol.orderBy("start_ms")
        moving = by_symbol.orderBy("start_ms").rangeBetween(-self.reach_ms, 0)
        output_df = combined.select(
            "symbol",
            "window_start",
            bar_end(),
            F.try_divide(
                F.sum("price_sum").over(moving), F.sum("price_count").over(moving)
            ).alias("moving_avg"),
            F.sum("trades").over(cumulative).alias("cumulative_trades"),
            try_cast_to_long(
                F.coalesce(F.sum("total_volume").over(cumulative), F.lit(0))
            ).alias("cumulative_volume"),
        )
        self.windows.write(output_df.where(F.col("window_start").isNotNull()), batch_id)

        is_recent = (
            F.col("start_ms") > F.max("start_ms").over(by_symbol) - self.reach_ms
        )
        with_recent = combined.withColumn(
            "recent",
            F.when(is_recent, F.struct("start_ms", "price_sum", "price_count")),
        )
        totals = [F.sum(name).alias(name) for name in ("trades", "total_volume")]
        self.past.write(
            with_recent.groupBy("symbol").agg(
                *totals, F.collect_list("recent").alias("recent")
            ),
            batch_id,
        )
