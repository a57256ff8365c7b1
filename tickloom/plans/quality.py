"""Data quality audits for the feed, the raw topic and the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import quality
from tickloom.operators.records import decode_trades
from tickloom.operators.trades import keyed_trades, priced_trades
from tickloom.plans.shared_sql import (
    TRADE_WINDOW,
    PRICED_TRADES,
    RECORD_TRADES,
    TRADES,
    time_bucket,
    json_object,
    json_string,
)
from tickloom.sources.captures import read_capture, read_payloads


def fractional_volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-second bar volumes with and without fractional-size trades."""
    return quality.fractional_volume_bars(
        keyed_trades(decode_trades(read_payloads(spark, data_dir, "trade_records")))
    )


FRACTIONAL_VOLUME_BARS_SQL = f"""
    SELECT symbol, {time_bucket("event_time", 5)} AS window_start, count(*) AS trades,
        sum(size) FILTER (isfinite(size)) AS full_volume, sum(volume)::BIGINT AS whole_volume,
        count(*) FILTER (isfinite(size) AND volume IS NULL) AS lossy_trades
    FROM {RECORD_TRADES} GROUP BY ALL
"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges of the raw topic that were never consumed."""
    return quality.find_offset_gaps(read_capture(spark, data_dir, "trade_records"))


TOPIC_OFFSET_GAPS_SQL = """
    SELECT topic_partition, lag(topic_offset) OVER place + 1 AS first_missing, topic_offset - 1 AS last_missing,
        last_missing - first_missing + 1 AS missing_records,
        lag(appended_at) OVER place AS appended_before, appended_at AS appended_after
    FROM trade_records WINDOW place AS (PARTITION BY topic_partition ORDER BY topic_offset) QUALIFY missing_records > 0
"""


def feed_connection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed connection's lifetime, message counts and longest gap between messages."""
    return quality.connection_health(read_payloads(spark, data_dir, "feed_messages"))


FEED_CONNECTION_HEALTH_SQL = f"""
    SELECT connection_id, min(received_at) AS first_seen, max(received_at) AS last_seen, count(*) AS messages,
        count(*) FILTER (kind = 'trade') AS trade_messages, count(*) FILTER (kind = 'ping') AS pings,
        count(*) FILTER (kind = 'error') AS errors, count(*) FILTER (message IS NULL) AS unreadable,
        coalesce(sum(json_array_length(message, '$.data')) FILTER (kind = 'trade'), 0)::BIGINT AS trades,
        max(silence) // 1000 AS longest_silence_ms
    FROM (
        SELECT *, {json_object("payload")} AS message, {json_string("message -> 'type'")} AS kind,
            epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY connection_id ORDER BY received_at)
                AS silence
        FROM (SELECT DISTINCT * FROM feed_messages)
    )
    GROUP BY connection_id
"""


def late_trade_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late trades per symbol that the global watermark drops at delays of 10, 60 and 600 seconds."""
    return quality.late_trades(keyed_trades(read_capture(spark, data_dir, "trade_log")))


LATE_TRADE_AUDIT_SQL = f"""
    WITH clocked AS (
        SELECT *, max(event_time) OVER (
            ORDER BY {time_bucket("received_at", 5)} RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
        ) AS clock
        FROM {TRADES}
    ), judged AS (
        SELECT *, {time_bucket("event_time", 5)} + INTERVAL 5 SECOND <= clock - to_seconds(delay_seconds) AS is_late
        FROM (SELECT *, unnest([10, 60, 600]) AS delay_seconds FROM clocked)
    )
    SELECT symbol, delay_seconds, count(*) AS trades, count(*) FILTER (is_late) AS late_trades,
        coalesce(sum(volume) FILTER (is_late), 0)::BIGINT AS late_volume
    FROM judged GROUP BY ALL
"""


def bad_tick_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid and outlier prices that would distort averages and charts, with a reason for each."""
    return quality.detect_bad_ticks(
        keyed_trades(read_capture(spark, data_dir, "trade_log"))
    )


BAD_TICK_SCREEN_SQL = f"""
    SELECT write_id, symbol, event_time, price, 'outlier' AS reason, median(price) OVER nearby AS local_median
    FROM {PRICED_TRADES} WINDOW nearby AS ({TRADE_WINDOW} ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
    QUALIFY count(*) OVER nearby >= 5 AND (price > 2 * local_median OR price < local_median / 2)
    UNION ALL
    SELECT write_id, symbol, event_time, price,
        CASE WHEN price IS NULL THEN 'missing' WHEN NOT isfinite(price) THEN 'not_finite' ELSE 'not_positive' END, NULL
    FROM {TRADES} WHERE price IS NULL OR NOT isfinite(price) OR price <= 0
"""


def raw_bar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw table volume with bar volume per symbol and day."""
    return quality.reconcile_raw_and_bars(
        keyed_trades(read_capture(spark, data_dir, "trade_log"))
    )


RAW_BAR_RECONCILIATION_SQL = f"""
    WITH marked AS (
        SELECT *, {time_bucket("event_time", 5)} AS window_start, row_number() OVER newest = 1 AS is_kept,
            (price IS NOT DISTINCT FROM first(price) OVER newest)
                AND (volume IS NOT DISTINCT FROM first(volume) OVER newest) AS is_same
        FROM {TRADES} WINDOW newest AS (PARTITION BY symbol, event_time ORDER BY write_id DESC)
    )
    SELECT symbol, event_time::DATE AS trade_date, count(*) AS bar_trades, count(*) FILTER (is_kept) AS raw_rows,
        count(*) FILTER (NOT is_kept AND is_same) AS resent_trades, count(*) FILTER (NOT is_same) AS lost_trades,
        coalesce(sum(volume), 0)::BIGINT AS bar_volume, coalesce(sum(volume) FILTER (is_kept), 0)::BIGINT AS raw_volume,
        count(DISTINCT window_start) FILTER (lost_volume <> 0) AS differing_windows
    FROM (
        SELECT *, sum(volume) FILTER (NOT is_kept) OVER (PARTITION BY symbol, window_start) AS lost_volume FROM marked
    )
    GROUP BY ALL
"""


def bar_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replayed and revised bars per symbol and day, and report the longest delay until a final write."""
    return quality.bar_revisions(read_capture(spark, data_dir, "bar_log"))


BAR_REVISION_AUDIT_SQL = """
    SELECT symbol, window_start::DATE AS bar_date, count(*) AS bars, sum(len(versions))::BIGINT AS writes,
        count(*) FILTER (len(versions) > 1 AND versions[1] IS NOT DISTINCT FROM versions[-1]) AS replayed_bars,
        count(*) FILTER (versions[1] IS DISTINCT FROM versions[-1]) AS revised_bars,
        max(abs(versions[-1].avg_price - versions[1].avg_price)) AS largest_price_revision,
        max(floor((epoch_us(settled_at) - epoch_us(window_start)) / 1000) - 5000)::BIGINT AS longest_wait_ms
    FROM (
        SELECT symbol, window_start, max(written_at) AS settled_at,
            list(struct_pack(avg_price, total_volume, price_change) ORDER BY write_id) AS versions
        FROM bar_log GROUP BY ALL
    )
    GROUP BY ALL
"""


def topic_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bars per symbol whose price change is distorted by out-of-order records, using valid prices only."""
    return quality.summarize_out_of_order_trades(
        priced_trades(decode_trades(read_payloads(spark, data_dir, "trade_records")))
    )


TOPIC_ORDER_AUDIT_SQL = f"""
    SELECT symbol, count(*) AS bars, count(*) FILTER (partitions > 1) AS multi_partition_bars,
        count(*) FILTER (arrived[-1] - arrived[1] <> timed[-1] - timed[1]) AS distorted_bars,
        count(*) FILTER ((arrived[-1] - arrived[1]) * (timed[-1] - timed[1]) < 0) AS inverted_bars
    FROM (
        SELECT symbol, count(DISTINCT topic_partition) AS partitions,
            list(price ORDER BY appended_at, topic_partition, topic_offset) AS arrived,
            list(price ORDER BY event_time, appended_at, topic_partition, topic_offset) AS timed
        FROM {RECORD_TRADES} WHERE isfinite(price) AND price > 0 GROUP BY symbol, {time_bucket("event_time", 5)}
    )
    GROUP BY symbol
"""
