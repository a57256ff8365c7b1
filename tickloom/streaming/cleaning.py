"""Streaming validation and deduplication of trade records."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import HOUR, epoch_micros, floor_time
from tickloom.operators.records import decode_trades, rejected_records
from tickloom.operators.skew import prefilter_by_keys
from tickloom.operators.trades import keyed_trades
from tickloom.sources.commits import BatchId
from tickloom.sources.market_tables import RAW_COLUMNS
from tickloom.sources.table import TableLayout, Table
from tickloom.sources.topics import Topic
from tickloom.streaming.runner import Run, for_each_batch, to_table

# A batch with more distinct hours than this scans its date partitions without time-range filters.
_MAX_HOURS = 100
_POSITION_COLUMNS = "topic_partition bigint, topic_offset bigint, appended_at timestamp_ntz, write_order array<bigint>"

ACCEPTED_TRADES = TableLayout(
    f"{_POSITION_COLUMNS}, symbol string, event_time timestamp_ntz, price double, volume bigint, volume_lost boolean",
    time="event_time",
)
QUARANTINE = TableLayout(f"{_POSITION_COLUMNS}, payload binary, verdict string")


def start_validation(
    topic: Topic, accepted: Table, quarantine: Table, run: Run
) -> StreamingQuery:
    """Route each record to ``accepted`` as a typed trade, or to ``quarantine`` unchanged with its rejection reason."""

    def route_batch(records: DataFrame, batch: BatchId) -> None:
        accepted.write(
            keyed_trades(decode_trades(records)).select(*accepted.schema.names), batch
        )
        quarantine.write(
            rejected_records(records).select(*quarantine.schema.names), batch
        )

    return topic.consume(
        accepted.spark,
        lambda records, run: for_each_batch(records, route_batch, quarantine, run),
        run,
    )


class DistinctTrades:
    """Deduplicated trades, each with the ``delivery_no`` it was first seen in. Nulls compare equal, as do NaNs.

    Duplicates can arrive arbitrarily late, so streaming state would be unbounded. Instead, each micro-batch is checked
    against the stored trades. Only the date partitions and time ranges it covers are read, and only the stored
    trades matching its symbols and event times are shuffled.
    """

    # Parquet predicate pushdown does not support timestamp_ntz, so event time is also stored as epoch microseconds.
    TRADES = TableLayout(
        "symbol string, event_time timestamp_ntz, price double, volume bigint, delivery_no int, event_micros bigint",
        time="event_time",
    )

    def __init__(self, spark: SparkSession, path: str):
        self.trades = Table.create(spark, path, self.TRADES)

    def start(self, trade_log: DataFrame, run: Run) -> StreamingQuery:
        trades = keyed_trades(trade_log).withColumn(
            "event_micros", epoch_micros(F.col("event_time"))
        )
        return to_table(
            trades.select(*self.trades.schema.names),
            self.trades,
            run,
            self._first_copies,
        )

    def read(self) -> DataFrame:
        return self.trades.read().drop("event_micros")

    def possible_originals(self, trades: DataFrame) -> DataFrame:
        """Return the stored trades that ``trades`` may duplicate."""
        micros = F.col("event_micros")
        ranges = (
            trades.groupBy(floor_time("event_time", HOUR))
            .agg(F.min(micros), F.max(micros))
            .take(_MAX_HOURS + 1)
        )
        existing = self.trades.read_dates_of(trades)
        if len(ranges) <= _MAX_HOURS:
            existing = existing.where(
                reduce(
                    or_,
                    [micros.between(start, end) for _, start, end in ranges],
                    F.lit(False),
                )
            )
        return prefilter_by_keys(existing, trades, ["symbol", "event_micros"])

    def _first_copies(self, trades: DataFrame) -> DataFrame:
        existing = self.possible_originals(trades).withColumn("is_new", F.lit(False))
        grouped = (
            trades.withColumn("is_new", F.lit(True))
            .unionByName(existing)
            .groupBy(*RAW_COLUMNS, "event_micros")
        )
        deduplicated = grouped.agg(
            F.min("delivery_no").alias("delivery_no"), F.every("is_new").alias("is_new")
        )
        return deduplicated.where("is_new").drop("is_new")
