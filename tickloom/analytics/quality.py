"""Data quality checks from the feed to the tables: missing, late, overwritten and anomalous records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.prices import decimal_difference, finite_or_null, is_finite
from tickloom.functions.times import elapsed_ms, floor_time, seconds
from tickloom.functions.volumes import try_cast_to_long, total_volume, wide_sum
from tickloom.operators.bars import BAR_SECONDS, bar_start
from tickloom.operators.feed import parse_messages
from tickloom.operators.series import SLICE, RunningAggregate, Series, small_scans
from tickloom.operators.skew import HotKeys, lookup_join
from tickloom.operators.trades import (
    first_price,
    has_usable_price,
    last_price,
    group_by_window,
    trade_date,
    trade_series,
)
from tickloom.sources.scratch import materialize


def fractional_volume_bars(decoded_trades: DataFrame) -> DataFrame:
    """Compare each bar's volume including fractional trade sizes with its integer volume."""
    size = finite_or_null(F.col("size"))
    return decoded_trades.groupBy("symbol", bar_start()).agg(
        F.count("*").alias("trades"),
        F.sum(size).alias("full_volume"),
        total_volume().alias("whole_volume"),
        F.count_if(size.isNotNull() & F.col("volume").isNull()).alias("lossy_trades"),
    )


def find_offset_gaps(records: DataFrame, block_bits: int = 12) -> DataFrame:
    """Return the ranges of offsets missing between the records read from each topic partition.

    Gaps are rare, so records are first counted in blocks of ``2 ** block_bits`` offsets. Only
    incomplete blocks are scanned record by record.
    """
    offset = F.col("topic_offset")
    prev_offset = F.col("offset_before")
    block_key = ["topic_partition", "block"]
    offsets = records.select(
        "topic_partition",
        offset,
        "appended_at",
        F.shiftright(offset, block_bits).alias("block"),
    )
    blocks = offsets.groupBy(*block_key).agg(
        F.min(offset).alias("topic_offset"),
        F.min_by("appended_at", offset).alias("appended_at"),
        F.max(offset).alias("last_offset"),
        F.max_by("appended_at", offset).alias("last_appended"),
        (F.count("*") <= F.max(offset) - F.min(offset)).alias("is_short"),
    )
    blocks = materialize(blocks, "offset-blocks")
    series = Series.of(blocks, ["topic_partition"], ["block"])
    between_blocks = series.with_previous(
        offset_before="last_offset", appended_before="last_appended"
    ).rows

    window = Window.partitionBy(*block_key).orderBy(offset)
    to_scan = lookup_join(
        offsets, blocks.where("is_short").select(*block_key, "is_short"), block_key
    ).where("is_short")
    within_blocks = to_scan.withColumns(
        {
            "offset_before": F.lag(offset).over(window),
            "appended_before": F.lag("appended_at").over(window),
        }
    )
    offset_pairs = between_blocks.unionByName(within_blocks, allowMissingColumns=True)
    return offset_pairs.where(offset > prev_offset + 1).select(
        "topic_partition",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing_records"),
        "appended_before",
        F.col("appended_at").alias("appended_after"),
    )


def connection_health(messages: DataFrame) -> DataFrame:
    """Summarize each feed connection's lifetime, deduplicated message counts by type and longest idle gap."""
    parsed = parse_messages(messages).select(
        "connection_id",
        "received_at",
        "message_id",
        "is_readable",
        "message_type",
        F.array_size("items").alias("size"),
    )
    series = Series.of(
        parsed.distinct(),
        ["connection_id"],
        ["received_at", "message_id"],
        like=messages,
    )
    message_type = F.col("message_type")
    counts = {
        "messages": F.count("*"),
        "trade_messages": F.count_if(message_type == "trade"),
        "pings": F.count_if(message_type == "ping"),
        "errors": F.count_if(message_type == "error"),
        "unreadable": F.count_if(~F.col("is_readable")),
        "trades": F.coalesce(F.sum("size"), F.lit(0)),
    }
    slice_stats = (
        series.deal(series.rows)
        .withColumn(
            "silence",
            elapsed_ms(F.lag("received_at").over(series.window), F.col("received_at")),
        )
        .groupBy(*series.partition)
        .agg(
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
            F.max("silence").alias("silence"),
            *[count.alias(name) for name, count in counts.items()],
        )
    )
    prev_last_seen = F.lag("last_seen").over(
        Window.partitionBy("connection_id").orderBy(SLICE)
    )
    return (
        slice_stats.withColumn(
            "silence",
            F.greatest("silence", elapsed_ms(prev_last_seen, F.col("first_seen"))),
        )
        .groupBy("connection_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            *[F.sum(name).alias(name) for name in counts],
            F.max("silence").alias("longest_silence_ms"),
        )
    )


def late_trades(
    trades: DataFrame, delays: Sequence[int] = (10, 60, 600), batch_seconds: int = 5
) -> DataFrame:
    """Count the trades that the bar stream would drop as late, per symbol and watermark delay.

    Trades are grouped into micro-batches by arrival time. All symbols share one watermark: the maximum
    event time of earlier batches minus the delay. A trade is late if its bar ends at or before the watermark.
    """
    arrivals = trades.select(
        "symbol",
        "event_time",
        "volume",
        floor_time("received_at", batch_seconds).alias("batch"),
    )
    batches = materialize(
        arrivals.groupBy("batch").agg(F.max("event_time").alias("newest")), "batches"
    )
    max_times = Series.of(batches, [], ["batch"]).running(
        clock=RunningAggregate(F.col("newest"), "max", inclusive=False)
    )
    joined = lookup_join(
        arrivals, max_times.rows.select("batch", "clock"), ["batch"]
    ).select("*", bar_start())

    def build_late_metrics(delay: int) -> Column:
        is_late = F.col("window_start") + seconds(BAR_SECONDS + delay) <= F.col("clock")
        return F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.count("*").alias("trades"),
            F.count_if(is_late).alias("late_trades"),
            try_cast_to_long(
                F.coalesce(wide_sum(F.when(is_late, F.col("volume"))), F.lit(0))
            ).alias("late_volume"),
        )

    per_symbol = joined.groupBy("symbol").agg(
        F.array(*map(build_late_metrics, delays)).alias("losses")
    )
    return per_symbol.select("symbol", F.inline("losses"))


def detect_bad_ticks(
    trades: DataFrame, radius: int = 5, min_periods: int = 5, factor: float = 2.0
) -> DataFrame:
    """Return trades whose price is null, non-finite, non-positive or an outlier (see ``with_outliers``)."""
    trades = trades.select("write_id", "symbol", "event_time", "price")
    price = F.col("price")
    reason = (
        F.when(price.isNull(), "missing")
        .when(~is_finite(price), "not_finite")
        .otherwise("not_positive")
    )
    invalid = trades.where(price.isNull() | ~has_usable_price()).withColumn(
        "reason", reason
    )
    valid = trades.where(has_usable_price())
    with small_scans(valid):
        flagged = materialize(
            with_outliers(valid, radius, min_periods, factor).dropna(
                subset="local_median"
            ),
            "outliers",
        )
    outliers = flagged.select(
        *trades.columns, F.lit("outlier").alias("reason"), "local_median"
    )
    return outliers.unionByName(invalid, allowMissingColumns=True)


def with_outliers(
    trades: DataFrame, radius: int = 5, min_periods: int = 5, factor: float = 2.0
) -> DataFrame:
    """Add ``local_median``, which is non-null only for outliers. Expects trades with usable prices.

    An outlier differs by more than a factor of ``factor`` from the centered rolling median, which
    covers ``radius`` prices on either side and requires at least ``min_periods`` prices in total.
    A sustained price move is therefore not an outlier, however large.
    """
    price = F.col("price")

    def collect_nearby_prices(window: WindowSpec) -> dict[str, Column]:
        return {
            "nearby": F.array(
                *[
                    F.lag(price, offset).over(window)
                    for offset in range(-radius, radius + 1)
                ]
            )
        }

    def exceeds_threshold(low: Column, high: Column) -> Column:
        return (price > low * factor) | (price < high / factor)

    windowed = (
        trade_series(trades)
        .framed(collect_nearby_prices, before=radius, after=radius)
        .rows
    )
    # A price close to both the min and the max is also close to the median, so almost all rows skip the sort.
    is_candidate = exceeds_threshold(F.array_min("nearby"), F.array_max("nearby"))
    with_sorted_prices = windowed.withColumn(
        "nearby", F.when(is_candidate, F.sort_array(F.array_compact("nearby")))
    )
    size = F.array_size("nearby")
    median = (
        F.get("nearby", F.shiftright(size - 1, 1))
        + F.get("nearby", F.shiftright(size, 1))
    ) / 2
    is_outlier = (size >= min_periods) & exceeds_threshold(median, median)
    return with_sorted_prices.select(
        *trades.columns, F.when(is_outlier, median).alias("local_median")
    )


def reconcile_raw_and_bars(trades: DataFrame) -> DataFrame:
    """Reconcile the raw table with the bars per symbol and day.

    They can differ because trades with the same symbol and event time overwrite each other in the raw table.
    """
    volume = F.coalesce("volume", F.lit(0))
    is_retained = F.col("write_id") == F.col("kept.write_id")
    values_match = F.col("price").eqNullSafe(F.col("kept.price")) & F.col(
        "volume"
    ).eqNullSafe(F.col("kept.volume"))
    # Only overwritten trades can make a window's volumes differ, so retained trades are aggregated directly by day.
    enriched = _with_retained_trade(trades).select("*", bar_start())
    subtotals = enriched.groupBy(
        "symbol",
        trade_date(),
        F.when(~is_retained, F.col("window_start")).alias("window_start"),
    ).agg(
        F.count("*").alias("bar_trades"),
        F.count_if(is_retained).alias("raw_rows"),
        F.count_if(~is_retained & values_match).alias("resent_trades"),
        F.count_if(~values_match).alias("lost_trades"),
        wide_sum(volume).alias("bar_volume"),
        wide_sum(F.when(is_retained, volume).otherwise(0)).alias("raw_volume"),
    )
    counts = [
        F.sum(name).alias(name)
        for name in ("bar_trades", "raw_rows", "resent_trades", "lost_trades")
    ]
    volumes = [total_volume(name).alias(name) for name in ("bar_volume", "raw_volume")]
    mismatch_count = F.count_if(F.col("bar_volume") != F.col("raw_volume")).alias(
        "differing_windows"
    )
    return subtotals.groupBy("symbol", "trade_date").agg(
        *counts, *volumes, mismatch_count
    )


def _with_retained_trade(trades: DataFrame) -> DataFrame:
    """Add ``kept``, the trade that the raw table retains for each symbol and event time."""
    key = ["event_time", "symbol"]
    latest = F.max(F.struct("write_id", "price", "volume"))
    hot_keys = HotKeys.of(trades, key)
    unskewed = trades.where(~hot_keys.match()).withColumn(
        "kept", latest.over(Window.partitionBy(*key))
    )
    if not hot_keys:
        return unskewed
    skewed = trades.where(hot_keys.match())
    # Safe to broadcast: there is one row per hot key, and the number of hot keys is capped regardless of data size.
    return unskewed.unionByName(
        skewed.join(F.broadcast(skewed.groupBy(*key).agg(latest.alias("kept"))), key)
    )


def bar_revisions(bar_log: DataFrame) -> DataFrame:
    """Summarize bar rewrites per symbol and day: counts, largest price revision and longest delay to the final write.

    A bar with multiple writes is 'revised' if the last write differs from the first, and 'replayed' otherwise.
    """
    value_columns = ["avg_price", "total_volume", "price_change"]
    bars = bar_log.groupBy("symbol", "window_start").agg(
        F.count("*").alias("writes"),
        F.max("written_at").alias("settled_at"),
        F.struct(
            *[F.min_by(name, "write_id").alias(name) for name in value_columns]
        ).alias("first"),
        F.struct(
            *[F.max_by(name, "write_id").alias(name) for name in value_columns]
        ).alias("last"),
    )
    is_revised = F.col("first") != F.col("last")
    price_revision = F.abs(
        decimal_difference(F.col("last.avg_price"), F.col("first.avg_price"))
    )
    return bars.groupBy(
        "symbol", F.col("window_start").cast("date").alias("bar_date")
    ).agg(
        F.count("*").alias("bars"),
        F.sum("writes").alias("writes"),
        F.count_if((F.col("writes") > 1) & ~is_revised).alias("replayed_bars"),
        F.count_if(is_revised).alias("revised_bars"),
        F.max(price_revision).alias("largest_price_revision"),
        F.max(
            elapsed_ms(
                F.col("window_start") + seconds(BAR_SECONDS), F.col("settled_at")
            )
        ).alias("longest_wait_ms"),
    )


def summarize_out_of_order_trades(decoded_trades: DataFrame) -> DataFrame:
    """Measure how out-of-order trades in the topic affect each symbol's bars.

    ``distorted_bars`` counts bars whose price change differs between arrival order and event-time
    order. ``inverted_bars`` counts those where the two changes have opposite signs.
    """
    arrival_order = ["appended_at", "topic_partition", "topic_offset"]
    orderings = {"by_arrival": arrival_order, "by_time": ["event_time", *arrival_order]}
    bars = group_by_window(decoded_trades, BAR_SECONDS).agg(
        (F.min("topic_partition") < F.max("topic_partition")).alias("is_scattered"),
        *[
            (last_price(order) - first_price(order)).alias(name)
            for name, order in orderings.items()
        ],
    )
    return bars.groupBy("symbol").agg(
        F.count("*").alias("bars"),
        F.count_if("is_scattered").alias("multi_partition_bars"),
        F.count_if(F.col("by_arrival") != F.col("by_time")).alias("distorted_bars"),
        F.count_if(F.signum("by_arrival") * F.signum("by_time") < 0).alias(
            "inverted_bars"
        ),
    )


def table_totals(raw: DataFrame, bars: DataFrame) -> DataFrame:
    """Return both tables' row count, volume and latest timestamp for each symbol in the raw table."""
    raw_totals = raw.groupBy("symbol").agg(
        F.count("*").alias("raw_rows"),
        total_volume().alias("raw_volume"),
        F.max("event_time").alias("last_event_time"),
    )
    bar_totals = bars.groupBy("symbol").agg(
        F.count("*").alias("bar_rows"),
        total_volume("total_volume").alias("bar_volume"),
        F.max("window_start").alias("last_window_start"),
    )
    return raw_totals.join(bar_totals, "symbol", "left").fillna({"bar_rows": 0})
