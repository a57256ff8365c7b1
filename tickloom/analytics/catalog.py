"""Joins between trades and the symbol catalog: enrichment, coverage and listing history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import utc_timestamp_literal
from tickloom.operators.keyed import last_write_wins
from tickloom.operators.series import RunningAggregate, Series
from tickloom.operators.skew import fits_broadcast, lookup_join
from tickloom.operators.trades import TRADE_ORDER

LISTING_COLUMNS = ["display_name", "market", "currency", "status"]

_EFFECTIVE_LISTING_COLUMNS = ["update_id", "market", "currency", "status", "is_active"]
# Up to this many listings per symbol, a broadcast range join is faster than sorting the trades.
_SHORT_HISTORY_THRESHOLD = 64


def enrich_with_listings(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``is_listed`` and the listing columns to every row, keeping rows whose symbol is not in the catalog."""
    listings = catalog.select(
        "symbol", F.lit(True).alias("is_listed"), *LISTING_COLUMNS
    )
    enriched = lookup_join(df, listings, ["symbol"]).fillna({"is_listed": False})
    return enriched.select(*df.columns, "is_listed", *LISTING_COLUMNS)


def classify_symbol_coverage(
    trades: DataFrame, catalog: DataFrame, now: datetime, stale_hours: int = 24
) -> DataFrame:
    """Classify every traded or listed symbol as 'unlisted', 'never_traded', 'stale' or 'live'."""
    trade_stats = trades.groupBy("symbol").agg(
        F.count("*").alias("trades"), F.max("event_time").alias("last_event_time")
    )
    listings = catalog.select("symbol", "status", F.lit(True).alias("is_listed"))
    stale_before = utc_timestamp_literal(now - timedelta(hours=stale_hours))
    coverage = (
        F.when(F.col("is_listed").isNull(), "unlisted")
        .when(F.col("trades") == 0, "never_traded")
        .when(F.col("last_event_time") < stale_before, "stale")
        .otherwise("live")
    )
    joined = trade_stats.join(listings, "symbol", "full").fillna({"trades": 0})
    return joined.select(
        "symbol", "status", "trades", "last_event_time", coverage.alias("coverage")
    )


def listing_history(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each symbol's SCD Type 2 listing history over [``valid_from``, ``valid_to``); a null bound is open-ended.

    An update that changes nothing does not create a new version.
    """
    events = _build_listing_events(catalog, updates)
    listings = _deduplicate_listing_events(events).withColumn(
        "listing", F.struct(*LISTING_COLUMNS)
    )
    series = Series.of(listings, ["symbol"], ["valid_from"], like=events).with_previous(
        listing_before="listing"
    )
    changes = series.where(~F.col("listing").eqNullSafe(F.col("listing_before")))
    periods = changes.framed(
        lambda window: {"valid_to": F.lead("valid_from").over(window)}, after=1
    )
    return periods.rows.select(
        "symbol", "valid_from", "valid_to", "update_id", *LISTING_COLUMNS
    )


def join_listings_as_of(
    trades: DataFrame, catalog: DataFrame, updates: DataFrame
) -> DataFrame:
    """Join each trade to the latest listing update as of its event time, falling back to the catalog listing."""
    trades = trades.select("write_id", "symbol", "event_time")
    events = _build_listing_events(catalog, updates).drop("display_name")
    events = events.withColumn("is_active", F.col("status").rlike(r"(?i)^active\z"))
    long_histories = (
        events.groupBy("symbol")
        .count()
        .where(F.col("count") > _SHORT_HISTORY_THRESHOLD)
    )
    use_broadcast = fits_broadcast(events) and long_histories.isEmpty()
    joined = (
        _as_of_join_broadcast(trades, events)
        if use_broadcast
        else _as_of_join_sorted(trades, events)
    )
    return joined.select(*trades.columns, *_EFFECTIVE_LISTING_COLUMNS).fillna(
        {"is_active": False}
    )


def _build_listing_events(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the valid updates with the catalog listings. Catalog rows have a null ``valid_from``, which sorts first."""
    valid_updates = updates.dropna(subset=["symbol", "effective_at"]).withColumnRenamed(
        "effective_at", "valid_from"
    )
    return valid_updates.unionByName(catalog, allowMissingColumns=True)


def _deduplicate_listing_events(events: DataFrame) -> DataFrame:
    return last_write_wins(events, ["symbol", "valid_from"], ["update_id"])


def _as_of_join_broadcast(trades: DataFrame, events: DataFrame) -> DataFrame:
    """As-of join for few listings: broadcast them to avoid shuffling the trades."""
    event_time = F.col("event_time")
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    periods = _deduplicate_listing_events(events).withColumnRenamed("symbol", "listed")
    periods = periods.withColumn(
        "valid_to",
        F.lead(valid_from).over(Window.partitionBy("listed").orderBy(valid_from)),
    )
    is_effective = (valid_from.isNull() | (valid_from <= event_time)) & (
        valid_to.isNull() | (event_time < valid_to)
    )
    return trades.join(
        F.broadcast(periods),
        (F.col("symbol") == F.col("listed")) & is_effective,
        "left",
    )


def _as_of_join_sorted(trades: DataFrame, events: DataFrame) -> DataFrame:
    """As-of join for any number of listings: union with the trades, sort and forward-fill to avoid join fan-out."""

    def union_with_trades(listings: DataFrame) -> DataFrame:
        # A listing has a null write_id, so it sorts before trades with the same timestamp.
        listing = F.struct(*_EFFECTIVE_LISTING_COLUMNS).alias("listing")
        listing_rows = listings.select(
            "symbol", F.col("valid_from").alias("event_time"), listing
        )
        return trades.unionByName(listing_rows, allowMissingColumns=True)

    series = Series.of(
        union_with_trades(_deduplicate_listing_events(events)),
        ["symbol"],
        TRADE_ORDER,
        like=union_with_trades(events),
    )
    filled = series.running(in_force=RunningAggregate(F.col("listing"), "last")).rows
    return filled.where(F.col("write_id").isNotNull()).select(
        *trades.columns, "in_force.*"
    )
