"""Symbol catalog queries and cross-sectional analytics by market and hour."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import catalog, correlation, indexes, markets
from tickloom.analytics.dashboard import get_latest_time
from tickloom.jobs.catalog import StoredCatalog
from tickloom.operators.trades import keyed_trades, priced_trades
from tickloom.plans.shared_sql import (
    TRADE_WINDOW,
    PRICED_TRADES,
    TRADES,
    bars_sql,
    time_bucket,
)
from tickloom.sources.captures import read_capture
from tickloom.sources.scratch import scratch_folder

_HOURS_SQL = bars_sql(PRICED_TRADES, "event_time, write_id", 3600)


def catalog_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each logged trade with its symbol's name, market, currency and status, if listed."""
    trades = read_capture(spark, data_dir, "trade_log").drop("received_at")
    return catalog.enrich_with_listings(
        trades, read_capture(spark, data_dir, "symbol_catalog")
    )


CATALOG_ENRICH_SQL = """
    SELECT write_id, trade.symbol, event_time, price, volume, listing.symbol IS NOT NULL AS is_listed,
        display_name, market, currency, status
    FROM trade_log AS trade LEFT JOIN symbol_catalog AS listing ON trade.symbol = listing.symbol
"""


def catalog_refresh_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the catalog, upsert the listing updates and return the merge outcome for each symbol."""
    stored_catalog = StoredCatalog(spark, scratch_folder(spark, "catalog"))
    stored_catalog.load(read_capture(spark, data_dir, "symbol_catalog"))
    return stored_catalog.refresh(read_capture(spark, data_dir, "symbol_updates"))


CATALOG_REFRESH_MERGE_SQL = """
    WITH listed AS (SELECT symbol, struct_pack(display_name, market, currency, status) AS old FROM symbol_catalog),
    updated AS (
        SELECT symbol, last(struct_pack(display_name, market, currency, status) ORDER BY effective_at, update_id) AS new
        FROM symbol_updates WHERE symbol IS NOT NULL AND effective_at IS NOT NULL GROUP BY symbol
    )
    SELECT symbol, unnest(coalesce(new, old)),
        CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL OR new IS NOT DISTINCT FROM old THEN 'unchanged'
            ELSE 'updated' END AS outcome
    FROM listed FULL JOIN updated USING (symbol)
"""


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with the catalog, classifying each symbol as unlisted, never traded, stale or live."""
    trade_log = read_capture(spark, data_dir, "trade_log")
    listings = read_capture(spark, data_dir, "symbol_catalog")
    return catalog.classify_symbol_coverage(
        keyed_trades(trade_log), listings, get_latest_time(trade_log, "received_at")
    )


CATALOG_COVERAGE_SQL = f"""
    SELECT symbol, status, count(write_id) AS trades, max(event_time) AS last_event_time,
        CASE WHEN count(symbol_catalog.symbol) = 0 THEN 'unlisted' WHEN trades = 0 THEN 'never_traded'
            WHEN last_event_time < (SELECT max(received_at) - INTERVAL 24 HOUR FROM trade_log) THEN 'stale'
            ELSE 'live' END AS coverage
    FROM {TRADES} FULL JOIN symbol_catalog USING (symbol) GROUP BY 1, 2
"""


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each symbol's listing history (SCD Type 2), with a validity interval for each version."""
    updates = read_capture(spark, data_dir, "symbol_updates")
    return catalog.listing_history(
        read_capture(spark, data_dir, "symbol_catalog"), updates
    )


LISTING_HISTORY_SQL = """
    WITH notices AS (
        SELECT * FROM symbol_updates WHERE symbol IS NOT NULL AND effective_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY symbol, effective_at ORDER BY update_id DESC) = 1
        UNION ALL BY NAME SELECT * FROM symbol_catalog
    ), changes AS (
        SELECT *, struct_pack(display_name, market, currency, status) AS listing FROM notices
        QUALIFY listing IS DISTINCT FROM lag(listing) OVER (PARTITION BY symbol ORDER BY effective_at NULLS FIRST)
    )
    SELECT symbol, effective_at AS valid_from,
        lead(effective_at) OVER (PARTITION BY symbol ORDER BY effective_at NULLS FIRST) AS valid_to,
        update_id, display_name, market, currency, status
    FROM changes
"""


def trades_status_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trade to its symbol's market, currency and status as of the trade's event time."""
    return catalog.join_listings_as_of(
        keyed_trades(read_capture(spark, data_dir, "trade_log")),
        read_capture(spark, data_dir, "symbol_catalog"),
        read_capture(spark, data_dir, "symbol_updates"),
    )


TRADES_STATUS_ASOF_SQL = f"""
    WITH listings AS (
        SELECT * FROM symbol_updates WHERE effective_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY symbol, effective_at ORDER BY update_id DESC) = 1
        UNION ALL BY NAME SELECT *, TIMESTAMP '0001-01-01' AS effective_at FROM symbol_catalog
    )
    SELECT write_id, trade.symbol, event_time, update_id, market, currency, status,
        coalesce(lower(status) = 'active', false) AS is_active
    FROM {TRADES} AS trade ASOF LEFT JOIN listings ON trade.symbol = listings.symbol AND event_time >= effective_at
"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing, declining and unchanged symbols and compute the median return per market and hour."""
    trades = priced_trades(read_capture(spark, data_dir, "trade_log"))
    return markets.market_breadth(
        trades, read_capture(spark, data_dir, "symbol_catalog")
    )


MARKET_BREADTH_SQL = f"""
    SELECT market, window_start AS hour_start, count(*) FILTER (close_price > open_price) AS advancers,
        count(*) FILTER (close_price < open_price) AS decliners,
        count(*) FILTER (close_price = open_price) AS unchanged,
        median(close_price / open_price - 1) AS median_return
    FROM {_HOURS_SQL} LEFT JOIN symbol_catalog USING (symbol) GROUP BY ALL
"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten gainers, losers and most active symbols for each hour."""
    return markets.top_movers(priced_trades(read_capture(spark, data_dir, "trade_log")))


TOP_MOVERS_SQL = " UNION ALL ".join(
    f"""
    SELECT window_start AS hour_start, '{leaderboard}' AS board,
        (row_number() OVER (PARTITION BY window_start ORDER BY {order_by}, symbol))::INT AS place,
        symbol, price_ratio, trades
    FROM (SELECT *, close_price / open_price AS price_ratio FROM {_HOURS_SQL}) WHERE {condition} QUALIFY place <= 10
    """
    for leaderboard, condition, order_by in (
        ("gainers", "price_ratio > 1", "price_ratio DESC"),
        ("losers", "price_ratio < 1", "price_ratio"),
        ("active", "true", "trades DESC"),
    )
)


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes where a symbol's volume exceeds five times its average per active minute in the prior hour."""
    return markets.volume_spikes(
        keyed_trades(read_capture(spark, data_dir, "trade_log"))
    )


VOLUME_SPIKES_SQL = f"""
    SELECT *, (count(*) OVER past)::INT AS baseline_minutes, avg(minute_volume) OVER past AS baseline_volume
    FROM (
        SELECT symbol, {time_bucket("event_time", 60)} AS minute_start, sum(volume)::BIGINT AS minute_volume
        FROM {TRADES} WHERE volume > 0 GROUP BY ALL
    )
    WINDOW past AS (
        PARTITION BY symbol ORDER BY minute_start
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    )
    QUALIFY baseline_minutes >= 5 AND minute_volume::HUGEINT * baseline_minutes > 5 * sum(minute_volume) OVER past
"""


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the imbalance between buyer- and seller-initiated volume per symbol and minute."""
    return markets.order_flow(priced_trades(read_capture(spark, data_dir, "trade_log")))


ORDER_FLOW_IMBALANCE_SQL = f"""
    SELECT symbol, {time_bucket("event_time", 60)} AS window_start,
        coalesce(sum(volume) FILTER (volume > 0 AND side > 0), 0)::BIGINT AS buy_volume,
        coalesce(sum(volume) FILTER (volume > 0 AND side < 0), 0)::BIGINT AS sell_volume,
        coalesce(sum(volume) FILTER (volume > 0 AND side IS NULL), 0)::BIGINT AS unsided_volume,
        (buy_volume - sell_volume) / nullif(buy_volume + sell_volume, 0) AS imbalance
    FROM (
        SELECT *, last_value(move IGNORE NULLS) OVER ({TRADE_WINDOW}) AS side
        FROM (SELECT *, nullif(price - lag(price) OVER ({TRADE_WINDOW}), 0) AS move FROM {PRICED_TRADES})
    )
    GROUP BY 1, 2
"""


def _member_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = priced_trades(read_capture(spark, data_dir, "trade_log"))
    return indexes.member_returns(
        trades, read_capture(spark, data_dir, "symbol_catalog")
    )


_MEMBER_RETURNS_SQL = f"""(
    WITH screened AS (
        SELECT *, count(*) OVER nearby >= 5
            AND (price > 2 * median(price) OVER nearby OR price < median(price) OVER nearby / 2) AS is_stray
        FROM {PRICED_TRADES} WINDOW nearby AS ({TRADE_WINDOW} ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
    ), hours AS (
        SELECT symbol, {time_bucket("event_time", 3600)} AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
            last(price ORDER BY event_time, write_id) FILTER (NOT is_stray) AS close_price, max(is_stray) AS had_stray
        FROM screened GROUP BY 1, 2 HAVING close_price IS NOT NULL
    )
    SELECT this.symbol, market, this.window_start AS hour_start, this.had_stray,
        this.close_price / before.close_price - 1 AS hour_return
    FROM hours AS this JOIN symbol_catalog USING (symbol)
    JOIN hours AS before ON before.symbol = this.symbol AND before.window_end = this.window_start
    WHERE market IS NOT NULL
)"""


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an hourly equal-weighted index for each market."""
    return indexes.market_index(_member_returns(spark, data_dir))


MARKET_INDEX_SQL = f"""
    SELECT market, hour_start, count(*) AS members, count(*) FILTER (had_stray) AS stray_members,
        avg(hour_return) AS index_return,
        100 * product(1 + index_return) OVER (PARTITION BY market ORDER BY hour_start) AS index_level
    FROM {_MEMBER_RETURNS_SQL} GROUP BY market, hour_start
"""


def market_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the beta and correlation of each symbol's hourly returns against the rest of its market."""
    return indexes.market_betas(_member_returns(spark, data_dir))


MARKET_BETAS_SQL = f"""
    SELECT symbol, market, count(*) AS hours,
        if(min(rest) < max(rest), regr_slope(hour_return, rest), NULL) AS beta,
        if(min(rest) < max(rest) AND min(hour_return) < max(hour_return), corr(hour_return, rest), NULL) AS correlation
    FROM (
        SELECT *, avg(hour_return) OVER (
            PARTITION BY market, hour_start ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ) AS rest
        FROM {_MEMBER_RETURNS_SQL}
    )
    WHERE rest IS NOT NULL GROUP BY symbol, market HAVING hours >= 12
"""


def closest_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's three most correlated symbols in the same market, based on hourly returns."""
    trades = priced_trades(read_capture(spark, data_dir, "trade_log"))
    return correlation.closest_partners(
        trades, read_capture(spark, data_dir, "symbol_catalog")
    )


RETURN_CORRELATIONS_SQL = f"""
    WITH hours AS {_HOURS_SQL}, returns AS (
        SELECT this.symbol, market, this.window_start, ln(this.close_price / before.close_price) AS value
        FROM hours AS this JOIN symbol_catalog USING (symbol)
        JOIN hours AS before
            ON before.symbol = this.symbol AND before.window_start = this.window_start - INTERVAL 1 HOUR
    )
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, market, count(*) AS common_hours,
        if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
    FROM returns AS a JOIN returns AS b USING (market, window_start)
    WHERE a.symbol < b.symbol GROUP BY ALL HAVING common_hours >= 12
"""

CLOSEST_PARTNERS_SQL = f"""
    SELECT symbol, market,
        (row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, partner))::INT AS place,
        partner, common_hours, correlation
    FROM (
        SELECT *, unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS partner
        FROM ({RETURN_CORRELATIONS_SQL}) WHERE correlation IS NOT NULL
    )
    QUALIFY place <= 3
"""


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each market's symbols into connected components linked by highly correlated returns."""
    trades = priced_trades(read_capture(spark, data_dir, "trade_log"))
    return correlation.comovement_groups(
        trades, read_capture(spark, data_dir, "symbol_catalog")
    )


COMOVEMENT_GROUPS_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT unnest([symbol_a, symbol_b]) AS member, unnest([symbol_b, symbol_a]) AS neighbour
        FROM ({RETURN_CORRELATIONS_SQL}) WHERE correlation >= 0.7
    ), reached AS (
        SELECT symbol, symbol AS member FROM symbol_catalog SEMI JOIN {PRICED_TRADES} USING (symbol)
        UNION SELECT symbol, neighbour FROM reached JOIN links USING (member)
    )
    SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reached GROUP BY symbol
"""
