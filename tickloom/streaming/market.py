"""The main pipeline: feed messages flow to the raw topic, then to the raw table, bar table and trade log."""

from collections.abc import Callable
from contextlib import suppress
from datetime import UTC, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import from_timestamp_ltz
from tickloom.operators.feed import feed_records, feed_trades
from tickloom.operators.records import bar_records, decode_trades
from tickloom.operators.series import Series
from tickloom.operators.trades import keyed_trades
from tickloom.sources.captures import SCHEMAS, repartition_for_parsing, stream_parquet
from tickloom.sources.commits import BatchId, ConcurrentRewriteError
from tickloom.sources.files import Folder
from tickloom.sources.market_tables import (
    RAW_COLUMNS,
    Store,
    bar_store,
    raw_store,
    conform_to_table,
)
from tickloom.sources.scratch import materialize
from tickloom.sources.table import Table
from tickloom.sources.topics import Topic
from tickloom.streaming.deliveries import Inbox
from tickloom.streaming.moving import MovingTotals
from tickloom.streaming.runner import Run, for_each_batch, run_concurrently, to_table
from tickloom.streaming.windows import closed_bars

# The two sort orders for selecting a bar's first and last trade.
ARRIVAL_ORDER = ("write_order",)
EVENT_ORDER = ("event_time", "write_order")

# A logged trade's write_id is its delivery number followed by this many bits for its row index in the delivery.
_ROW_INDEX_BITS = 36


def start_ingest(
    spark: SparkSession,
    source: str,
    topic: Topic,
    run: Run,
    symbols: list[str] | None = None,
    keyed: bool = False,
) -> StreamingQuery:
    """Publish one record per trade in the feed messages landing at ``source``, optionally filtered to ``symbols``."""
    messages = repartition_for_parsing(
        stream_parquet(spark, source, SCHEMAS["feed_messages"])
    )
    return topic.publish_stream(
        feed_records(feed_trades(messages, symbols), keyed), run
    )


def start_raw_stream(
    topic: Topic, raw: Store, run: Run, from_latest: bool = False
) -> StreamingQuery:
    """Upsert the topic's trades into the raw table. The query is stateless and never drops late trades."""

    def start_query(records: DataFrame, run: Run) -> StreamingQuery:
        return to_table(conform_to_table(raw, decode_trades(records)), raw, run)

    return topic.consume(raw.spark, start_query, run, from_latest)


def start_bar_stream(
    topic: Topic,
    bars: Store,
    run: Run,
    from_latest: bool = False,
    order: tuple[str, ...] = ARRIVAL_ORDER,
) -> StreamingQuery:
    """Aggregate the topic's trades into 5-second bars and write each bar once, when the watermark closes it."""

    def start_query(records: DataFrame, run: Run) -> StreamingQuery:
        return store_bars(
            closed_bars(keyed_trades(decode_trades(records)), order), bars, run
        )

    return topic.consume(bars.spark, start_query, run, from_latest)


def open_trade_log(spark: SparkSession, path: str) -> Inbox:
    """Open the trade log at ``path``, creating the directory if it is missing."""
    Folder(spark, path).make()
    return Inbox(spark, path, SCHEMAS["trade_log"])


def start_log_stream(
    topic: Topic, log: Inbox, run: Run, from_latest: bool = False
) -> StreamingQuery:
    """Append the topic's trades to the trade log exactly once, one delivery per batch, numbered in arrival order.

    The log retains late and overwritten trades, and is the source for live views, indicators and repairs.
    """

    def append_batch(trades: DataFrame, batch_id: BatchId) -> None:
        delivery_no = log.number_of(batch_id)
        numbered = (
            Series.of(materialize(trades, "arrivals"), [], ARRIVAL_ORDER)
            .numbered("place")
            .rows
        )
        write_id = F.lit(delivery_no << _ROW_INDEX_BITS) + F.col("place")
        received_at = F.coalesce(
            "appended_at",
            from_timestamp_ltz(F.timestamp_micros(F.col("write_order")[0])),
        )
        delivery_df = numbered.select(
            write_id.alias("write_id"), *RAW_COLUMNS, received_at.alias("received_at")
        )
        log.deliver(delivery_df, delivery_no)

    def start_query(records: DataFrame, run: Run) -> StreamingQuery:
        trades = keyed_trades(decode_trades(records)).select(
            *RAW_COLUMNS, "appended_at", *ARRIVAL_ORDER
        )
        return for_each_batch(trades, append_batch, log, run)

    return topic.consume(log.spark, start_query, run, from_latest)


def store_bars(bar_stream: DataFrame, bars: Store, run: Run) -> StreamingQuery:
    """Upsert a stream of bars. Their ``write_id`` is the batch timestamp, which is stable across replays."""
    return to_table(
        conform_to_table(
            bars,
            bar_stream.withColumn("write_id", F.unix_micros(F.current_timestamp())),
        ),
        bars,
        run,
    )


def publish_bars(bar_stream: DataFrame, topic: Topic, run: Run) -> StreamingQuery:
    """Publish a stream of bars as JSON records for downstream consumers."""
    return topic.publish_stream(bar_records(bar_stream), run)


def start_bar_publisher(
    spark: SparkSession, topic: Topic, target: Topic, run: Run
) -> StreamingQuery:
    """Publish each closed 5-second bar of the raw ``topic`` to the ``target`` topic."""

    def start_query(records: DataFrame, run: Run) -> StreamingQuery:
        return publish_bars(
            closed_bars(keyed_trades(decode_trades(records)), ARRIVAL_ORDER),
            target,
            run,
        )

    return topic.consume(spark, start_query, run)


def run_market_job(
    spark: SparkSession,
    topic: Topic,
    raw_location: str,
    bar_location: str,
    run: Run,
    from_latest: bool = False,
    order: tuple[str, ...] = ARRIVAL_ORDER,
    watch: Callable[[StreamingQuery], None] | None = None,
    log_path: str | None = None,
    keep_days: int | None = None,
) -> tuple[Store, Store]:
    """Stream a topic into the raw and bar tables and an optional trade log at ``log_path``, then return the tables.

    Each query has its own checkpoint. If one fails, the job raises its error. ``watch`` is called with each query
    every few seconds and after it terminates. If ``keep_days`` is set, the tables expire date partitions more than
    that many days before today.
    """
    raw = raw_store(spark, raw_location)
    bars = bar_store(spark, bar_location)
    retention_tables = (
        []
        if keep_days is None
        else [Table(spark, raw_location), Table(spark, bar_location)]
    )

    def monitor_and_expire(query: StreamingQuery) -> None:
        if watch:
            watch(query)
        for table in retention_tables:
            # If a query has just compacted an old date partition, the next poll expires it.
            with suppress(ConcurrentRewriteError):
                table.expire(
                    datetime.combine(
                        datetime.now(UTC).date() - timedelta(keep_days), time.min
                    )
                )

    query_factories = [
        lambda: start_bar_stream(topic, bars, run.part("bars"), from_latest, order),
        lambda: start_raw_stream(topic, raw, run.part("raw"), from_latest),
    ]
    if log_path:
        query_factories.append(
            lambda: start_log_stream(
                topic, open_trade_log(spark, log_path), run.part("log"), from_latest
            )
        )
    run_concurrently(*query_factories, watch=monitor_and_expire)
    return raw, bars


def run_live_analytics(
    spark: SparkSession, topic: Topic, path: str, run: Run
) -> MovingTotals:
    """Stream the topic into a trade log, and maintain each symbol's moving average and running totals from it."""
    log = open_trade_log(spark, f"{path}/log")
    view = MovingTotals(spark, path)
    stages = [
        lambda: start_log_stream(topic, log, run.part("log")),
        lambda: view.start(log.stream(), run.part("view")),
    ]
    for concurrent_stages in (
        [[stage] for stage in stages] if run.until_done else [stages]
    ):
        run_concurrently(*concurrent_stages)
    return view
