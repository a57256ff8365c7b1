"""Pipelines whose jobs read upstream output: the topic's trade log and incrementally loaded tables."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.analytics.dashboard import MAX_LOOKBACK_HOURS, Selection, get_latest_time
from tickloom.functions.prices import DECIMAL_PRICE
from tickloom.jobs import loads
from tickloom.jobs.live_dashboard import LiveDashboard
from tickloom.jobs.reads import read_chart_points
from tickloom.plans.replays import DELIVERY_CUTOFFS, until_done
from tickloom.plans.shared_sql import (
    BAR_WINDOW,
    RAW_ROWS,
    RECORD_TRADES,
    STORED_BARS,
    TRADES,
    bars_sql,
    time_bucket,
)
from tickloom.plans.topics import ARRIVAL_ORDER_SQL, TIMELY_RECORDS_SQL
from tickloom.sources.captures import SCHEMAS, read_capture
from tickloom.sources.market_tables import bar_table, raw_table
from tickloom.sources.scratch import materialize, scratch_folder
from tickloom.sources.topics import FolderTopic
from tickloom.streaming import market
from tickloom.streaming.deliveries import Inbox, split_by_time
from tickloom.streaming.retention import RetainedTrades

# Requested symbols, mapped to their lookback in hours or None for the full history.
REQUESTS = {"VELTRIX:ORBUSD": 1, "NORVA FX:1": 24, "XOVU": 48, "QZLA": None}
# Batch cutoff times for the dashboard refreshes and the retention stream, respectively.
REFRESH_CUTS = ("2024-03-06 00:01:00", "2024-03-08 00:00:00", "2024-03-08 00:00:05")
SIX_HOUR_CUTS = tuple(
    str(datetime(2024, 3, 6) + timedelta(hours=hours)) for hours in range(6, 72, 6)
)

_CLOSED_UNTIL_SQL = (
    f"(SELECT max(event_time) - INTERVAL 10 SECOND FROM {RECORD_TRADES})"
)


def topic_to_live_analytics(
    spark: SparkSession, data_dir: str, cuts: Sequence[str] = DELIVERY_CUTOFFS
) -> DataFrame:
    """Compute each symbol's one-minute moving average and running totals every five seconds from the topic's log."""
    scratch_dir = scratch_folder(spark, "live-analytics")
    inbox = Inbox(spark, f"{scratch_dir}/topic", SCHEMAS["trade_records"])
    for _ in inbox.replay(
        read_capture(spark, data_dir, "trade_records"), "appended_at", cuts
    ):
        view = market.run_live_analytics(
            spark,
            FolderTopic(inbox.path),
            f"{scratch_dir}/analytics",
            until_done(scratch_dir),
        )
    return view.read()


TOPIC_TO_LIVE_ANALYTICS_SQL = f"""
    SELECT symbol, window_start, window_start + INTERVAL 5 SECOND AS window_end,
        sum(price_sum) OVER minute / nullif(sum(price_count) OVER minute, 0) AS moving_avg,
        (sum(trades) OVER so_far)::BIGINT AS cumulative_trades,
        coalesce(sum(volume) OVER so_far, 0)::BIGINT AS cumulative_volume
    FROM (
        SELECT symbol, {time_bucket("event_time", 5)} AS window_start, count(*) AS trades, sum(volume) AS volume,
            sum(price) AS price_sum, count(price) AS price_count
        FROM {TIMELY_RECORDS_SQL} GROUP BY 1, 2
    )
    WHERE window_end <= {_CLOSED_UNTIL_SQL}
    WINDOW so_far AS ({BAR_WINDOW}), minute AS ({BAR_WINDOW} RANGE INTERVAL 55 SECOND PRECEDING)
"""


def topic_to_repaired_bars(
    spark: SparkSession, data_dir: str, cuts: Sequence[str] = DELIVERY_CUTOFFS
) -> DataFrame:
    """Run the market job, repair its bars from its trade log, and return them with trade counts before and after."""
    scratch_dir = scratch_folder(spark, "repair")
    inbox = Inbox(spark, f"{scratch_dir}/topic", SCHEMAS["trade_records"])
    topic = FolderTopic(inbox.path)
    trade_log = market.open_trade_log(spark, f"{scratch_dir}/log")
    run_config = until_done(scratch_dir)
    bar_table(spark, f"{scratch_dir}/bars", counted=True)
    for _ in inbox.replay(
        read_capture(spark, data_dir, "trade_records"), "appended_at", cuts
    ):
        raw, bars = market.run_market_job(
            spark,
            topic,
            f"{scratch_dir}/raw",
            f"{scratch_dir}/bars",
            run_config,
            log_path=trade_log.path,
        )
    raw.compact()
    streamed_counts = materialize(
        bars.read().select(*bars.layout.key, F.col("trades").alias("streamed_trades")),
        "streamed",
    )
    loads.repair_bars(bars, trade_log.read())
    repaired_bars = (
        bars.read()
        .join(streamed_counts, bars.layout.key, "left")
        .fillna({"streamed_trades": 0})
    )
    value_cols = [
        "trades",
        "avg_price",
        "total_volume",
        "price_change",
        "streamed_trades",
    ]
    return repaired_bars.select("symbol", "window_start", "window_end", *value_cols)


TOPIC_TO_REPAIRED_BARS_SQL = f"""
    SELECT symbol, window_start, window_end, trades, avg_price, total_volume, price_change,
        coalesce(streamed, 0) AS streamed_trades
    FROM {bars_sql(RECORD_TRADES, ARRIVAL_ORDER_SQL)} LEFT JOIN (
        SELECT symbol, window_start, trades AS streamed FROM {bars_sql(TIMELY_RECORDS_SQL, ARRIVAL_ORDER_SQL)}
        WHERE window_end <= {_CLOSED_UNTIL_SQL}
    ) USING (symbol, window_start)
"""


def store_keyed_reads(
    spark: SparkSession, data_dir: str, requests: Mapping[str, int | None] = REQUESTS
) -> DataFrame:
    """Load the raw and bar tables, then read each requested symbol's chart series from them for its lookback."""
    scratch_dir = scratch_folder(spark, "keyed-reads")
    trade_log = read_capture(spark, data_dir, "trade_log")
    bar_log = read_capture(spark, data_dir, "bar_log")
    raw, bars = loads.create_tables_if_missing(
        spark, f"{scratch_dir}/raw", f"{scratch_dir}/bars"
    )
    loads.load_trades(raw, trade_log)
    loads.load_bars(bars, bar_log)
    raw_selections, bar_selections = (
        [Selection(symbol, hours, as_of) for symbol, hours in requests.items()]
        for as_of in (
            get_latest_time(trade_log, "received_at"),
            get_latest_time(bar_log, "written_at"),
        )
    )
    return read_chart_points(raw, bars, raw_selections, bar_selections)


STORE_KEYED_READS_SQL = f"""
    SELECT symbol, series, point_time, row_number() OVER (PARTITION BY symbol, series ORDER BY point_time) AS point_no,
        price, volume, price_change
    FROM (
        SELECT symbol, 'bar' AS series, window_start AS point_time, avg_price AS price, total_volume AS volume,
            price_change, (SELECT max(written_at) FROM bar_log) AS latest
        FROM {STORED_BARS}
        UNION ALL
        SELECT symbol, 'raw', event_time, try_cast(price::VARCHAR AS DECIMAL(38, 10)), volume,
            NULL, (SELECT max(received_at) FROM trade_log)
        FROM {RAW_ROWS}
    ) JOIN (
        VALUES {", ".join(f"('{symbol}', {hours or 'NULL'})" for symbol, hours in REQUESTS.items())}
    ) AS request (symbol, hours) USING (symbol)
    WHERE hours IS NULL OR point_time >= latest - to_hours(hours)
"""


def store_retention_stream(
    spark: SparkSession,
    data_dir: str,
    hours: int = MAX_LOOKBACK_HOURS,
    cuts: Sequence[str] = SIX_HOUR_CUTS,
) -> DataFrame:
    """Stream the trade log into a live table retaining the last ``hours``, archive older rows, and read both back."""
    scratch_dir = scratch_folder(spark, "retention")
    view = RetainedTrades(spark, f"{scratch_dir}/view", hours)
    inbox = Inbox(spark, f"{scratch_dir}/inbox", SCHEMAS["trade_log"])
    for _ in inbox.replay(
        read_capture(spark, data_dir, "trade_log"), "received_at", cuts
    ):
        view.start(inbox.stream(), until_done(scratch_dir)).awaitTermination()
    return view.read()


STORE_RETENTION_STREAM_SQL = f"""
    SELECT symbol, event_time, write_id, price, volume,
        if(event_time < (SELECT max(received_at) FROM trade_log) - INTERVAL 48 HOUR, 'archive', 'live') AS tier
    FROM {RAW_ROWS}
"""


def dashboard_live_refresh(
    spark: SparkSession, data_dir: str, cuts: Sequence[str] = REFRESH_CUTS
) -> DataFrame:
    """Load the raw and bar tables in batches, refresh the dashboard after each, and return every refresh's metrics."""
    scratch_dir = scratch_folder(spark, "live-dashboard")
    raw = raw_table(spark, f"{scratch_dir}/raw")
    bars = bar_table(spark, f"{scratch_dir}/bars", DECIMAL_PRICE)
    dashboard = LiveDashboard(spark, f"{scratch_dir}/dashboard", raw, bars)
    trade_batches = split_by_time(
        read_capture(spark, data_dir, "trade_log"), "received_at", cuts
    )
    bar_batches = split_by_time(
        read_capture(spark, data_dir, "bar_log"), "written_at", cuts
    )
    snapshots = []
    for refresh_no, (trade_log, bar_log) in enumerate(
        zip(trade_batches, bar_batches), start=1
    ):
        loads.append_logs(raw, bars, trade_log, bar_log)
        metrics = dashboard.refresh().figures()
        snapshots.append(
            materialize(
                metrics.select(F.lit(refresh_no).alias("refresh_no"), "*"), "figures"
            )
        )
    return reduce(DataFrame.union, snapshots)


DASHBOARD_LIVE_REFRESH_SQL = f"""
    WITH refreshes AS (
        SELECT n::INT AS refresh_no, bounds[n] AS since, bounds[n + 1] AS before
        FROM (SELECT {["-infinity", *REFRESH_CUTS, "infinity"]}::TIMESTAMP[] AS bounds), range(1, 5) AS numbers (n)
    ), prices AS (
        SELECT refresh_no, symbol, count(*) AS raw_rows, count_if(received_at >= since) AS changed_prices,
            max(event_time) AS last_event_time, last(price ORDER BY event_time) AS last_price
        FROM (
            FROM {TRADES} JOIN refreshes ON received_at < before
            QUALIFY row_number() OVER (PARTITION BY refresh_no, symbol, event_time ORDER BY write_id DESC) = 1
        )
        WHERE symbol <> '' GROUP BY 1, 2
    ), bars AS (
        SELECT *, count(*) OVER own AS bar_rows, count_if(written_at >= since) OVER own AS changed_bars
        FROM (
            FROM bar_log JOIN refreshes ON written_at < before
            QUALIFY row_number() OVER (PARTITION BY refresh_no, symbol, window_start ORDER BY write_id DESC) = 1
        )
        WINDOW own AS (PARTITION BY refresh_no, symbol) QUALIFY window_start = max(window_start) OVER own
    )
    SELECT refresh_no, symbol, raw_rows, coalesce(bar_rows, 0) AS bar_rows,
        (changed_prices + coalesce(changed_bars, 0))::BIGINT AS changed_rows, last_event_time, last_price,
        window_start, avg_price, price_change, total_volume
    FROM prices LEFT JOIN bars USING (refresh_no, symbol)
"""
