"""Streaming views over the trade log, run in a single pass or incrementally with a restart after each delivery."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.replays import DELIVERY_CUTOFFS, delivery_no_sql, until_done
from tickloom.plans.shared_sql import (
    TRADE_WINDOW,
    PRICED_TRADES,
    TRADES,
    bars_sql,
    time_bucket,
)
from tickloom.sources.captures import SCHEMAS, read_capture, stream_capture
from tickloom.sources.market_tables import bar_table
from tickloom.sources.scratch import scratch_folder
from tickloom.sources.table import Table
from tickloom.streaming.activity import HeavySymbols, MarketActivity
from tickloom.streaming.deliveries import Inbox
from tickloom.streaming.live import LiveBars, PriceAlerts, PriceBoard, RunningTotals
from tickloom.streaming.monitoring import RUN_METRICS, run_monitored_bars
from tickloom.streaming.views import (
    DistinctTrades,
    LiveView,
    SlidingBars,
    TradingBursts,
)

_ViewFactory = Callable[[SparkSession, str], LiveView]

_WATERMARK_SQL = f"(SELECT max(event_time) - INTERVAL 10 SECOND FROM {TRADES})"


def _run_view_once(
    spark: SparkSession, data_dir: str, open_view: _ViewFactory
) -> DataFrame:
    """Create a view, run it once over the full trade log and return its contents."""
    scratch_dir = scratch_folder(spark, "view")
    view = open_view(spark, f"{scratch_dir}/view")
    view.start(
        stream_capture(spark, data_dir, "trade_log"), until_done(scratch_dir)
    ).awaitTermination()
    return view.read()


def _run_view_incrementally(
    spark: SparkSession, data_dir: str, open_view: _ViewFactory, cuts: Sequence[str]
) -> DataFrame:
    """Run a new view once per trade log delivery, resuming from its checkpoint, and return its contents."""
    scratch_dir = scratch_folder(spark, "view")
    view = open_view(spark, f"{scratch_dir}/view")
    inbox = Inbox(spark, f"{scratch_dir}/inbox", SCHEMAS["trade_log"])
    for _ in inbox.replay(
        read_capture(spark, data_dir, "trade_log"), "received_at", cuts
    ):
        view.start(inbox.stream(), until_done(scratch_dir)).awaitTermination()
    return view.read()


def sliding_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's average price, volume and price change in one-minute windows sliding every five seconds."""
    return _run_view_once(spark, data_dir, SlidingBars)


SLIDING_BARS_STREAM_SQL = f"""
    SELECT symbol, {time_bucket("event_time", 5)} - to_seconds(back) AS window_start,
        window_start + INTERVAL 60 SECOND AS window_end, avg(price) AS avg_price, sum(volume)::BIGINT AS total_volume,
        last(price ORDER BY event_time, write_id) - first(price ORDER BY event_time, write_id) AS price_change,
        count(*) AS trades
    FROM (SELECT *, unnest(range(0, 60, 5)) AS back FROM {TRADES})
    GROUP BY 1, 2 HAVING window_end <= {_WATERMARK_SQL}
"""


def trading_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each symbol's trades into bursts using session windows with a one-minute inactivity gap."""
    return _run_view_once(spark, data_dir, TradingBursts)


TRADING_BURSTS_STREAM_SQL = f"""
    SELECT symbol, min(event_time) AS burst_start, max(event_time) AS burst_end, count(*) AS trades,
        sum(volume)::BIGINT AS total_volume,
        last(price ORDER BY event_time, write_id) - first(price ORDER BY event_time, write_id) AS price_change
    FROM (
        SELECT *, count(*) FILTER (silence > INTERVAL 60 SECOND) OVER ({TRADE_WINDOW}) AS burst
        FROM (SELECT *, event_time - lag(event_time) OVER ({TRADE_WINDOW}) AS silence FROM {PRICED_TRADES})
    )
    GROUP BY symbol, burst HAVING burst_end <= (SELECT max(event_time) - INTERVAL 70 SECOND FROM {PRICED_TRADES})
"""


def market_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade count, volume and turnover by market, currency and finalized one-minute window."""
    read_catalog = partial(read_capture, spark, data_dir, "symbol_catalog")
    return _run_view_once(
        spark, data_dir, partial(MarketActivity, read_catalog=read_catalog)
    )


MARKET_ACTIVITY_STREAM_SQL = f"""
    SELECT market, currency, {time_bucket("event_time", 60)} AS window_start, count(*) AS trades,
        coalesce(sum(volume) FILTER (volume > 0), 0)::BIGINT AS total_volume,
        coalesce(sum(price * volume) FILTER (isfinite(price) AND price > 0 AND volume > 0), 0) AS turnover
    FROM {TRADES} LEFT JOIN symbol_catalog USING (symbol)
    GROUP BY 1, 2, 3 HAVING window_start + INTERVAL 60 SECOND <= {_WATERMARK_SQL}
"""


def heavy_symbols_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (symbols with about 1% or more of a day's trades) using bounded-size sketches."""
    return _run_view_once(spark, data_dir, HeavySymbols)


def cumulative_volume_stream(
    spark: SparkSession, data_dir: str, cuts: Sequence[str] = DELIVERY_CUTOFFS
) -> DataFrame:
    """Track each symbol's cumulative trade count and volume per five-second arrival interval, across restarts."""
    return _run_view_incrementally(spark, data_dir, RunningTotals, cuts)


CUMULATIVE_VOLUME_STREAM_SQL = f"""
    SELECT symbol, {time_bucket("received_at", 5)} AS interval_start, coalesce(sum(volume), 0)::BIGINT AS interval_volume,
        (sum(count(*)) OVER so_far)::BIGINT AS cumulative_trades,
        (sum(interval_volume) OVER so_far)::BIGINT AS cumulative_volume
    FROM {TRADES} GROUP BY 1, 2 WINDOW so_far AS (PARTITION BY symbol ORDER BY interval_start)
"""


def live_bars_stream(
    spark: SparkSession, data_dir: str, cuts: Sequence[str] = DELIVERY_CUTOFFS
) -> DataFrame:
    """Emit five-second bars immediately and update them when late trades arrive."""
    return _run_view_incrementally(spark, data_dir, LiveBars, cuts)


LIVE_BARS_STREAM_SQL = f"""
    SELECT symbol, window_start, window_end, avg_price, total_volume, price_change, revisions
    FROM {bars_sql(TRADES, "event_time, write_id")} JOIN (
        SELECT symbol, {time_bucket("event_time", 5)} AS window_start,
            (count(DISTINCT {delivery_no_sql("received_at")}) - 1)::INT AS revisions
        FROM {TRADES} GROUP BY ALL
    ) USING (symbol, window_start)
"""


def latest_price_stream(
    spark: SparkSession, data_dir: str, cuts: Sequence[str] = DELIVERY_CUTOFFS
) -> DataFrame:
    """Track each symbol's latest price and tick direction; a late trade never overwrites a newer price."""
    return _run_view_incrementally(spark, data_dir, PriceBoard, cuts)


LATEST_PRICE_STREAM_SQL = f"""
    SELECT symbol, event_time, price, volume, lag(price) OVER ({TRADE_WINDOW}) AS previous_price,
        ['down', 'flat', 'up'][sign(price - previous_price) + 2] AS direction,
        count(*) OVER (PARTITION BY symbol) AS trades
    FROM {PRICED_TRADES} QUALIFY row_number() OVER ({TRADE_WINDOW}) = trades
"""


def trade_dedup_stream(
    spark: SparkSession, data_dir: str, cuts: Sequence[str] = DELIVERY_CUTOFFS
) -> DataFrame:
    """Deduplicate trades across restarts, recording the delivery in which each first arrived."""
    return _run_view_incrementally(spark, data_dir, DistinctTrades, cuts)


TRADE_DEDUP_STREAM_SQL = f"""
    SELECT symbol, event_time, price, volume, min({delivery_no_sql("received_at")}) AS delivery_no
    FROM {TRADES} GROUP BY ALL
"""


def price_move_alerts_stream(
    spark: SparkSession, data_dir: str, cuts: Sequence[str] = DELIVERY_CUTOFFS
) -> DataFrame:
    """Emit an alert whenever a symbol's price moves at least 1% from its price at the previous alert."""
    return _run_view_incrementally(spark, data_dir, PriceAlerts, cuts)


PRICE_MOVE_ALERTS_STREAM_SQL = f"""
    WITH RECURSIVE trades AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY received_at, write_id) AS n FROM {PRICED_TRADES}
    ), walk AS (
        SELECT *, price AS anchor_price FROM trades WHERE n = 1
        UNION ALL
        SELECT trades.*, if(abs(walk.price - anchor_price) >= 0.01::DOUBLE * anchor_price, walk.price, anchor_price)
        FROM walk JOIN trades ON trades.symbol = walk.symbol AND trades.n = walk.n + 1
    )
    SELECT write_id, symbol, event_time, price, anchor_price, if(price > anchor_price, 'up', 'down') AS direction
    FROM walk WHERE abs(price - anchor_price) >= 0.01::DOUBLE * anchor_price
"""


def stream_progress_metrics(
    spark: SparkSession, data_dir: str, cuts: Sequence[str] = DELIVERY_CUTOFFS
) -> DataFrame:
    """Report input rows, dropped late trades, the watermark, and written and open bars for each bar stream run."""
    scratch_dir = scratch_folder(spark, "monitored-bars")
    bars = bar_table(spark, f"{scratch_dir}/bars")
    metrics = Table.create(spark, f"{scratch_dir}/metrics", RUN_METRICS)
    inbox = Inbox(spark, f"{scratch_dir}/inbox", SCHEMAS["trade_log"])
    for delivery_no in inbox.replay(
        read_capture(spark, data_dir, "trade_log"), "received_at", cuts
    ):
        run_monitored_bars(inbox, delivery_no, bars, metrics, until_done(scratch_dir))
    return metrics.read()


STREAM_PROGRESS_METRICS_SQL = f"""
    WITH logged AS (
        SELECT symbol, if(symbol IS NOT NULL, event_time, NULL) AS trade_time,
            {time_bucket("trade_time", 5)} + INTERVAL 5 SECOND AS window_end, {delivery_no_sql("received_at")} AS delivery_no
        FROM trade_log
    ), runs AS (
        SELECT *, lag(watermark_time) OVER (ORDER BY delivery_no) AS watermark_before
        FROM (
            SELECT delivery_no, count(*) AS input_rows, count(*) - count(trade_time) AS unkeyed_rows,
                max(max(trade_time)) OVER (ORDER BY delivery_no) - INTERVAL 10 SECOND AS watermark_time
            FROM logged GROUP BY delivery_no
        )
    ), pending AS (
        SELECT DISTINCT runs.delivery_no, symbol, window_end, window_end <= watermark_time AS closes
        FROM runs JOIN logged
            ON logged.delivery_no <= runs.delivery_no AND window_end > coalesce(watermark_before, '-infinity')
    )
    SELECT delivery_no, input_rows, unkeyed_rows,
        (SELECT count(*) FROM logged WHERE delivery_no = runs.delivery_no AND window_end <= watermark_before)
            AS late_trades,
        watermark_time,
        (SELECT count(*) FROM pending WHERE delivery_no = runs.delivery_no AND closes) AS bars_written,
        (SELECT count(*) FROM pending WHERE delivery_no = runs.delivery_no AND NOT closes) AS bars_open
    FROM runs
"""
