"""Queries that load, upsert, compact and backfill the stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.prices import DECIMAL_PRICE
from tickloom.jobs import loads
from tickloom.operators.bars import recompute_bars
from tickloom.operators.trades import keyed_trades
from tickloom.plans.replays import DELIVERY_CUTOFFS, delivery_no_sql
from tickloom.plans.shared_sql import RAW_ROWS, STORED_BARS, TRADES, bars_sql
from tickloom.sources.captures import read_capture
from tickloom.sources.market_tables import RAW_COLUMNS, bar_table, raw_table
from tickloom.sources.scratch import scratch_folder
from tickloom.sources.table import Table
from tickloom.streaming.deliveries import split_by_time

# The bar log is applied in two deliveries: writes before this date, then the rest.
BAR_DELIVERY_CUTS = ("2024-03-05",)


def store_setup_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the raw and bar tables with decimal prices, load the trade log into the raw table and read it back."""
    scratch_dir = scratch_folder(spark, "store")
    raw_store, _ = loads.create_tables_if_missing(
        spark, f"{scratch_dir}/raw", f"{scratch_dir}/bars"
    )
    loads.load_trades(raw_store, read_capture(spark, data_dir, "trade_log"))
    return raw_store.read().select(RAW_COLUMNS)


STORE_SETUP_AND_LOAD_SQL = f"""
    SELECT symbol, event_time, try_cast(price::VARCHAR AS DECIMAL(38, 10)) AS price, volume FROM {RAW_ROWS}
"""


def raw_store_upsert(
    spark: SparkSession, data_dir: str, cuts: Sequence[str] = DELIVERY_CUTOFFS
) -> DataFrame:
    """Upsert the trade log one delivery at a time. Later deliveries overwrite matching keys, even for past dates."""
    table = Table.create(
        spark, scratch_folder(spark, "delivered"), loads.DELIVERED_TRADES_LAYOUT
    )
    deliveries = split_by_time(
        read_capture(spark, data_dir, "trade_log"), "received_at", cuts
    )
    for delivery_no, delivery_df in enumerate(deliveries, start=1):
        loads.merge_delivery(table, delivery_df, delivery_no)
    return table.read().drop("write_id")


RAW_STORE_UPSERT_SQL = f"""
    SELECT symbol, event_time, last(price ORDER BY delivery_no, write_id) AS price,
        last(volume ORDER BY delivery_no, write_id) AS volume,
        min(delivery_no) AS first_delivery, max(delivery_no) AS last_delivery, count(*) AS writes
    FROM (SELECT *, {delivery_no_sql("received_at")} AS delivery_no FROM {TRADES}) GROUP BY symbol, event_time
"""


def raw_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the trade log into a table organized by date and symbol, newest first, and summarize the result."""
    trade_log_df = read_capture(spark, data_dir, "trade_log")
    raw_store = raw_table(spark, scratch_folder(spark, "compacted"))
    loads.load_trades(raw_store, trade_log_df)
    return loads.summarize_compaction(raw_store.read(), trade_log_df)


RAW_STORE_COMPACTION_SQL = f"""
    SELECT symbol, event_time::DATE AS trade_date, count(*) AS kept_rows, sum(writes - 1)::BIGINT AS overwritten_rows,
        min(event_time) AS oldest_time, max(event_time) AS newest_time,
        last(price ORDER BY event_time) AS newest_price, sum(volume)::BIGINT AS total_volume
    FROM {RAW_ROWS} JOIN (SELECT symbol, event_time, count(*) AS writes FROM {TRADES} GROUP BY ALL)
        USING (symbol, event_time)
    GROUP BY ALL
"""


def bar_store_upsert(
    spark: SparkSession, data_dir: str, cuts: Sequence[str] = BAR_DELIVERY_CUTS
) -> DataFrame:
    """Upsert the bar log into the bar table one delivery at a time, keeping the latest write per window."""
    bar_store = bar_table(spark, scratch_folder(spark, "bars"), DECIMAL_PRICE)
    for delivery_df in split_by_time(
        read_capture(spark, data_dir, "bar_log"), "written_at", cuts
    ):
        loads.load_bars(bar_store, delivery_df)
    return bar_store.read()


BAR_STORE_UPSERT_SQL = f"""
    SELECT symbol, window_start, window_end, avg_price, total_volume, price_change, write_id FROM {STORED_BARS}
"""


def bars_5s_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all 5-second bars from the trade log, including late trades and open windows."""
    return recompute_bars(keyed_trades(read_capture(spark, data_dir, "trade_log")))


BARS_5S_RECOMPUTE_SQL = f"""
    SELECT symbol, window_start, bar.window_end, bar.avg_price, bar.total_volume, bar.price_change,
        arrived.price_change AS arrival_price_change, bar.trades
    FROM {bars_sql(TRADES, "event_time, write_id")} AS bar
    JOIN {bars_sql(TRADES, "write_id")} AS arrived USING (symbol, window_start)
"""


def bars_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the bar table with bars recomputed from the trade log and return each bar's merge outcome."""
    bar_store = bar_table(spark, scratch_folder(spark, "backfill"))
    loads.load_bars(bar_store, read_capture(spark, data_dir, "bar_log"))
    return loads.backfill_bars(
        bar_store, keyed_trades(read_capture(spark, data_dir, "trade_log"))
    )


BARS_BACKFILL_MERGE_SQL = f"""
    SELECT symbol, window_start, window_end, avg_price, total_volume, price_change,
        CASE WHEN NOT is_new THEN 'kept' WHEN count(*) OVER bar = 2 THEN 'replaced' ELSE 'inserted' END AS outcome
    FROM (
        SELECT symbol, window_start, window_end, if(isfinite(avg_price), avg_price, NULL) AS avg_price, total_volume,
            if(isfinite(price_change), price_change, NULL) AS price_change, true AS is_new
        FROM {bars_sql(TRADES, "event_time, write_id")}
        UNION ALL
        SELECT symbol, window_start, window_end, avg_price::DOUBLE, total_volume, price_change::DOUBLE, false
        FROM {STORED_BARS}
    )
    WINDOW bar AS (PARTITION BY symbol, window_start) QUALIFY is_new = max(is_new) OVER bar
"""
