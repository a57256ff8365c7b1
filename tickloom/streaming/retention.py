"""Retain raw trades for the longest lookback period and move older trades to an archive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.analytics.dashboard import MAX_LOOKBACK_HOURS
from tickloom.functions.times import utc_timestamp_literal
from tickloom.sources.commits import BatchId
from tickloom.sources.table import TableLayout, Table
from tickloom.streaming.runner import Run, for_each_batch


class RetainedTrades:
    """Latest write per symbol and event time: in ``live`` if within ``hours`` of the latest arrival, else ``archive``.

    Both tables deduplicate the same way, so archiving is idempotent and a replay recovers from a failure at any
    point. Every batch rewrites the date partition containing the retention cutoff, so prefer large batches.
    """

    TRADES = TableLayout(
        "symbol string, event_time timestamp_ntz, write_id bigint, price double, volume bigint",
        key=["symbol", "event_time"],
        version=["write_id"],
        time="event_time",
    )
    CLOCK = TableLayout("received_at timestamp_ntz")

    def __init__(self, spark: SparkSession, path: str, hours: int = MAX_LOOKBACK_HOURS):
        self.live = Table.create(spark, f"{path}/live", self.TRADES)
        self.archive = Table.create(spark, f"{path}/archive", self.TRADES)
        self.clock = Table.create(spark, f"{path}/clock", self.CLOCK)
        self.retention = timedelta(hours=hours)

    def start(self, log: DataFrame, run: Run) -> StreamingQuery:
        return for_each_batch(log, self._advance, self.clock, run)

    def read(self) -> DataFrame:
        """Return the union of both tables, with a ``tier`` column identifying each row's source."""
        live = self.live.read().withColumn("tier", F.lit("live"))
        return live.unionByName(
            self.archive.read().withColumn("tier", F.lit("archive"))
        )

    def _advance(self, log: DataFrame, batch_id: BatchId) -> None:
        latest_arrival = (
            log.select("received_at")
            .union(self.clock.read())
            .agg(F.max("received_at"))
            .first()[0]
        )
        if latest_arrival is None:
            return
        self.live.write(log.select(*self.live.schema.names), batch_id)
        self.live.expire(latest_arrival - self.retention, self.archive)
        self.clock.overwrite(
            self.clock.spark.range(0, 1, 1, 1).select(
                utc_timestamp_literal(latest_arrival).alias("received_at")
            ),
            batch_id,
        )
