"""Sliding-window bars built from closed panes, each holding a symbol's aggregates for one slide interval.

Spark's built-in sliding window would write every pane to the state of each overlapping window,
which dominates the cost of processing a backlog. Here the state store has one row per open
pane, and closed panes are buffered in a small table until the last window containing them closes.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import MINUTE, epoch_ms, from_timestamp_ltz
from tickloom.functions.volumes import WIDE_VOLUME, try_cast_to_long
from tickloom.operators.bars import BAR_SECONDS, BAR_SUMS, mean_price
from tickloom.operators.trades import keyed_trades
from tickloom.sources.commits import BatchId
from tickloom.sources.scratch import cached
from tickloom.sources.table import TableLayout, Table
from tickloom.streaming.runner import Run, drain_batch, for_each_batch
from tickloom.streaming.windows import aggregate_panes


class SlidingBars:
    """Per-symbol bars of ``length`` seconds, sliding every ``slide`` seconds. Each is written once, when it closes."""

    BARS = TableLayout(
        "symbol string, window_start timestamp_ntz, window_end timestamp_ntz, "
        "avg_price double, total_volume bigint, price_change double, trades bigint"
    )
    # Time is measured in slide intervals since the Unix epoch: pane n and window n both end after n slides.
    PANES = TableLayout(
        "symbol string, slide_no bigint, trades bigint, price_sum double, price_count bigint, "
        f"total_volume {WIDE_VOLUME}, first_price double, last_price double"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: int = MINUTE,
        slide: int = BAR_SECONDS,
    ):
        if length % slide:
            raise ValueError(
                f"the length must be a multiple of the slide, not {length} and {slide}"
            )
        self.bars = Table.create(spark, f"{path}/bars", self.BARS)
        self.waiting = Table.create(spark, f"{path}/panes", self.PANES)
        self.slide = slide
        self.panes_per_bar = length // slide

    def start(self, log: DataFrame, run: Run) -> StreamingQuery:
        panes = aggregate_panes(keyed_trades(log), self.slide)
        panes = panes.withColumn(
            "slide_no",
            (epoch_ms(F.col("window_end")) / (1_000 * self.slide)).cast("bigint"),
        )
        return for_each_batch(
            panes.select(*self.waiting.schema.names),
            partial(self._close, run),
            self.waiting,
            run,
        )

    def read(self) -> DataFrame:
        return self.bars.read()

    def _close(self, run: Run, closed_panes: DataFrame, batch_id: BatchId) -> None:
        """Write the windows that this batch's watermark closes."""
        watermarks = (
            run.watermark_ms(self.bars.spark, number)
            for number in (batch_id.number - 1, batch_id.number)
        )
        prev_closed_slide, closed_slide = (
            watermark // (1_000 * self.slide) for watermark in watermarks
        )
        if closed_slide == prev_closed_slide:
            drain_batch(closed_panes)
            return
        with cached(closed_panes):
            panes = closed_panes.unionByName(self.waiting.read())
            first_slide = prev_closed_slide + 1 if prev_closed_slide else None
            self.bars.write(self._windows(panes, first_slide, closed_slide), batch_id)
            self.waiting.overwrite(
                panes.where(F.col("slide_no") + self.panes_per_bar - 1 > closed_slide),
                batch_id,
            )

    def _windows(
        self, panes: DataFrame, first_slide: int | None, last_slide: int
    ) -> DataFrame:
        """Return the non-empty windows from ``first_slide`` (unbounded if None) through ``last_slide``.

        A window differs from the previous one only when a pane enters or leaves, so aggregates are
        computed only at those points and forward-filled to the next change.
        """
        slide_no = F.col("slide_no")
        pane_exits = panes.select(
            "symbol", (slide_no + self.panes_per_bar).alias("slide_no")
        )
        # Skew is bounded: a symbol has at most two rows per slide that the batch spans.
        by_symbol = Window.partitionBy("symbol").orderBy(slide_no)
        frame = by_symbol.rangeBetween(1 - self.panes_per_bar, 0)
        pane_no = F.when(F.col("trades") > 0, slide_no)
        price_change = F.max_by("last_price", pane_no).over(frame) - F.min_by(
            "first_price", pane_no
        ).over(frame)
        slide_ranges = panes.unionByName(pane_exits, allowMissingColumns=True).select(
            "symbol",
            *[F.sum(name).over(frame).alias(name) for name in BAR_SUMS],
            price_change.alias("price_change"),
            F.greatest(slide_no, F.lit(first_slide)).alias("first"),
            F.least(F.lead(slide_no).over(by_symbol) - 1, F.lit(last_slide)).alias(
                "last"
            ),
        )
        slide_ranges = slide_ranges.where(
            (F.col("trades") > 0) & (F.col("first") <= F.col("last"))
        )
        return slide_ranges.withColumn(
            "slide_no", F.explode(F.sequence("first", "last"))
        ).select(
            "symbol",
            self._time(slide_no - self.panes_per_bar).alias("window_start"),
            self._time(slide_no).alias("window_end"),
            mean_price().alias("avg_price"),
            try_cast_to_long("total_volume").alias("total_volume"),
            "price_change",
            "trades",
        )

    def _time(self, slide_no: Column) -> Column:
        return from_timestamp_ltz(F.timestamp_seconds(slide_no * self.slide))
