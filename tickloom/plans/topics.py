"""Pipelines from the feed through the raw topic to the raw and bar tables, using directory-backed topics."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.analytics.dashboard import symbol_overview
from tickloom.analytics.quality import table_totals
from tickloom.operators.feed import feed_trades
from tickloom.operators.records import decode_bars, decode_trades, logged_trade_records
from tickloom.operators.trades import keyed_trades
from tickloom.plans.replays import DELIVERY_CUTOFFS, delivery_no_sql, until_done
from tickloom.plans.shared_sql import (
    DECODED_RECORDS,
    RECORD_TRADES,
    TRADES,
    time_bucket,
    closed_bars_sql,
    trade_items_sql,
    epoch_ms_to_timestamp,
)
from tickloom.sources.captures import (
    SCHEMAS,
    capture_path,
    read_capture,
    read_payloads,
    stream_capture,
)
from tickloom.sources.market_tables import (
    BAR_COLUMNS,
    RAW_COLUMNS,
    bar_table,
    raw_table,
)
from tickloom.sources.scratch import scratch_folder
from tickloom.sources.table import Table
from tickloom.sources.topics import FolderTopic
from tickloom.streaming import market
from tickloom.streaming.cleaning import ACCEPTED_TRADES, QUARANTINE, start_validation
from tickloom.streaming.deliveries import Inbox
from tickloom.streaming.windows import closed_bars

# The symbols that the feed is subscribed to.
SUBSCRIPTIONS = ("QZLA", "XOVU", "VELTRIX:ORBUSD", "NORVA FX:1")

ARRIVAL_ORDER_SQL = "appended_at, topic_partition, topic_offset"


def _captured_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(capture_path(data_dir, "trade_records"))


def subscribed_trades(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] = SUBSCRIPTIONS
) -> DataFrame:
    """Extract trades for the subscribed symbols from archived feed messages, deduplicating repeated messages."""
    return (
        feed_trades(read_payloads(spark, data_dir, "feed_messages"), symbols)
        .drop("whole_volume")
        .distinct()
    )


SUBSCRIBED_TRADES_SQL = f"""
    SELECT * FROM {trade_items_sql("(SELECT DISTINCT * FROM feed_messages)")} WHERE symbol IN {SUBSCRIPTIONS}
"""


def feed_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed's trades to the raw topic as flat JSON records, and read them back."""
    scratch_dir = scratch_folder(spark, "ingest")
    topic = FolderTopic(f"{scratch_dir}/topic")
    market.start_ingest(
        spark, capture_path(data_dir, "feed_messages"), topic, until_done(scratch_dir)
    ).awaitTermination()
    return decode_trades(topic.read(spark)).select(
        F.col("sequence")[0].alias("message_id"),
        F.col("sequence")[1].cast("int").alias("item_no"),
        "symbol",
        "price",
        F.col("size").alias("volume"),
        "event_ms",
    )


FEED_INGEST_STREAM_SQL = f"SELECT * FROM {trade_items_sql('feed_messages')}"


def trade_records_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each raw topic record into a typed trade, with nulls for fields that cannot be parsed."""
    decoded_df = decode_trades(read_payloads(spark, data_dir, "trade_records"))
    return decoded_df.select(
        "topic_partition",
        "topic_offset",
        "symbol",
        "price",
        "volume",
        "event_ms",
        "event_time",
    )


TRADE_RECORDS_DECODE_SQL = f"""
    SELECT topic_partition, topic_offset, symbol, price, volume, event_ms, event_time FROM {DECODED_RECORDS}
"""


def trade_records_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route raw topic records to the accepted or quarantine table and return each record's validation result."""
    scratch_dir = scratch_folder(spark, "validation")
    accepted_table = Table.create(spark, f"{scratch_dir}/accepted", ACCEPTED_TRADES)
    quarantine_table = Table.create(spark, f"{scratch_dir}/quarantine", QUARANTINE)
    start_validation(
        _captured_topic(data_dir),
        accepted_table,
        quarantine_table,
        until_done(scratch_dir),
    ).awaitTermination()
    key_cols = ["topic_partition", "topic_offset"]
    accepted_df = accepted_table.read().select(
        *key_cols, F.lit("accepted").alias("verdict"), "volume_lost"
    )
    return accepted_df.unionByName(
        quarantine_table.read().select(
            *key_cols, "verdict", F.lit(False).alias("volume_lost")
        )
    )


TRADE_RECORDS_QUARANTINE_SQL = f"""
    SELECT topic_partition, topic_offset,
        CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty' WHEN record IS NULL THEN 'corrupt'
            WHEN symbol IS NULL THEN 'null_symbol' WHEN event_time IS NULL THEN 'null_timestamp'
            ELSE 'accepted' END AS verdict,
        verdict = 'accepted' AND volume IS NULL AND coalesce(json_type(record, '$.volume'), 'NULL') <> 'NULL'
            AS volume_lost
    FROM {DECODED_RECORDS}
"""


def trade_log_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the trade log to the raw topic, keyed and sequenced by symbol, and read the records back."""
    topic = FolderTopic(scratch_folder(spark, "republished"))
    topic.publish(
        logged_trade_records(keyed_trades(read_capture(spark, data_dir, "trade_log")))
    )
    return decode_trades(topic.read(spark)).select(
        F.col("sequence")[0].alias("write_id"),
        "record_key",
        F.col("sequence")[1].alias("symbol_seq"),
        F.col("payload").cast("string"),
        "price",
        "volume",
        "event_ms",
    )


def raw_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic into the raw table, keeping the latest record per symbol and millisecond."""
    scratch_dir = scratch_folder(spark, "raw-stream")
    raw_store = raw_table(spark, f"{scratch_dir}/raw")
    market.start_raw_stream(
        _captured_topic(data_dir), raw_store, until_done(scratch_dir)
    ).awaitTermination()
    return raw_store.read().select(RAW_COLUMNS)


def _raw_table_sql(trades: str) -> str:
    return f"""
        SELECT symbol, event_time, last(price ORDER BY {ARRIVAL_ORDER_SQL}) AS price,
            last(volume ORDER BY {ARRIVAL_ORDER_SQL}) AS volume
        FROM {trades} GROUP BY symbol, event_time
    """


RAW_STORE_STREAM_SQL = _raw_table_sql(RECORD_TRADES)


def stream_start_at_latest(
    spark: SparkSession, data_dir: str, cuts: Sequence[str] = DELIVERY_CUTOFFS
) -> DataFrame:
    """Stream into the raw table from the latest offsets at the first cutoff, stop at the second, then resume."""
    scratch_dir = scratch_folder(spark, "raw-from-latest")
    raw_store = raw_table(spark, f"{scratch_dir}/raw")
    inbox = Inbox(spark, f"{scratch_dir}/topic", SCHEMAS["trade_records"])
    start_stream = partial(
        market.start_raw_stream, FolderTopic(inbox.path), raw_store, from_latest=True
    )
    deliveries = inbox.replay(
        read_capture(spark, data_dir, "trade_records"), "appended_at", cuts
    )
    next(deliveries)
    query = start_stream(replace(until_done(scratch_dir), until_done=False))
    try:
        query.processAllAvailable()
        next(deliveries, None)
        query.processAllAvailable()
    finally:
        query.stop()
    for _ in deliveries:
        start_stream(until_done(scratch_dir)).awaitTermination()
    return raw_store.read().select(RAW_COLUMNS)


STREAM_START_AT_LATEST_SQL = _raw_table_sql(
    f"(SELECT * FROM {RECORD_TRADES} WHERE {delivery_no_sql('appended_at')} > 1)"
)


def bars_5s_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic into 5-second bars, each written once when the 10-second watermark closes it."""
    scratch_dir = scratch_folder(spark, "bar-stream")
    bar_store = bar_table(spark, f"{scratch_dir}/bars")
    market.start_bar_stream(
        _captured_topic(data_dir), bar_store, until_done(scratch_dir)
    ).awaitTermination()
    return bar_store.read().select(BAR_COLUMNS)


BARS_5S_STREAM_SQL = (
    f"SELECT * FROM {closed_bars_sql(RECORD_TRADES, ARRIVAL_ORDER_SQL)}"
)


def bars_stream_restart(
    spark: SparkSession, data_dir: str, cuts: Sequence[str] = DELIVERY_CUTOFFS
) -> DataFrame:
    """Restart the bar stream at each cutoff, restoring open windows and dropping late trades for closed ones."""
    scratch_dir = scratch_folder(spark, "bar-restarts")
    bar_store = bar_table(spark, f"{scratch_dir}/bars")
    inbox = Inbox(spark, f"{scratch_dir}/topic", SCHEMAS["trade_records"])
    for _ in inbox.replay(
        read_capture(spark, data_dir, "trade_records"), "appended_at", cuts
    ):
        market.start_bar_stream(
            FolderTopic(inbox.path), bar_store, until_done(scratch_dir)
        ).awaitTermination()
    return bar_store.read().select(BAR_COLUMNS)


TIMELY_RECORDS_SQL = f"""(
    WITH delivered AS (SELECT *, {delivery_no_sql("appended_at")} AS delivery_no FROM {RECORD_TRADES})
    SELECT * FROM delivered AS trade
    WHERE {time_bucket("event_time", 5)} + INTERVAL 15 SECOND
        > (SELECT coalesce(max(event_time), '-infinity') FROM delivered WHERE delivery_no < trade.delivery_no)
)"""

BARS_STREAM_RESTART_SQL = (
    f"SELECT * FROM {closed_bars_sql(TIMELY_RECORDS_SQL, ARRIVAL_ORDER_SQL)}"
)


def market_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic into the raw and bar tables concurrently and return per-symbol totals for both."""
    scratch_dir = scratch_folder(spark, "market")
    topic = _captured_topic(data_dir)
    raw_store, bar_store = market.run_market_job(
        spark,
        topic,
        f"{scratch_dir}/raw",
        f"{scratch_dir}/bars",
        until_done(scratch_dir),
    )
    return table_totals(raw_store.read(), bar_store.read())


MARKET_STREAM_JOB_SQL = f"""
    SELECT symbol, raw_rows, raw_volume, last_event_time, coalesce(bar_rows, 0) AS bar_rows, bar_volume,
        last_window_start
    FROM (
        SELECT symbol, count(*) AS raw_rows, sum(volume)::BIGINT AS raw_volume, max(event_time) AS last_event_time
        FROM ({RAW_STORE_STREAM_SQL}) GROUP BY symbol
    ) LEFT JOIN (
        SELECT symbol, count(*) AS bar_rows, sum(total_volume)::BIGINT AS bar_volume,
            max(window_start) AS last_window_start
        FROM ({BARS_5S_STREAM_SQL}) GROUP BY symbol
    ) USING (symbol)
"""


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end (feed, raw topic, raw and bar tables) and return each symbol's latest bar."""
    scratch_dir = scratch_folder(spark, "chain")
    topic = FolderTopic(f"{scratch_dir}/topic")
    run = until_done(scratch_dir)
    market.start_ingest(
        spark, capture_path(data_dir, "feed_messages"), topic, run.part("ingest")
    ).awaitTermination()
    raw_store, bar_store = market.run_market_job(
        spark, topic, f"{scratch_dir}/raw", f"{scratch_dir}/bars", run
    )
    overview_df = symbol_overview(raw_store.read(), bar_store.read()).where(
        (F.col("symbol") != "") & (F.col("bar_rows") > 0)
    )
    latest_bar_cols = ["window_start", "avg_price", "total_volume", "price_change"]
    return overview_df.select("symbol", "raw_rows", "bar_rows", *latest_bar_cols)


FEED_TO_DASHBOARD_SQL = f"""
    WITH trades AS (
        SELECT * REPLACE (if(volume = floor(volume), try_cast(volume AS BIGINT), NULL) AS volume),
            {epoch_ms_to_timestamp("event_ms")} AS event_time
        FROM {trade_items_sql("feed_messages")} WHERE symbol IS NOT NULL AND event_time IS NOT NULL
    )
    SELECT symbol, raw_rows, count(*) OVER (PARTITION BY symbol) AS bar_rows,
        window_start, avg_price, total_volume, price_change
    FROM {closed_bars_sql("trades", "message_id, item_no")}
    JOIN (SELECT symbol, count(DISTINCT event_time) AS raw_rows FROM trades GROUP BY symbol) USING (symbol)
    WHERE symbol <> '' QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) = 1
"""


def bars_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish closed 5-second bars from the trade log to the transformed-data topic, and read them back."""
    scratch_dir = scratch_folder(spark, "bar-topic")
    topic = FolderTopic(f"{scratch_dir}/topic")
    bars_df = closed_bars(
        keyed_trades(stream_capture(spark, data_dir, "trade_log")), ["write_id"]
    )
    market.publish_bars(bars_df, topic, until_done(scratch_dir)).awaitTermination()
    return decode_bars(topic.read(spark))


BARS_TOPIC_PUBLISH_SQL = f"SELECT * FROM {closed_bars_sql(TRADES, 'write_id')}"
