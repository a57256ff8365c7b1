"""Jobs that create, load and repair the raw and bar tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.prices import DECIMAL_PRICE, finite_or_null
from tickloom.functions.volumes import total_volume
from tickloom.operators.bars import BAR_SECONDS, bar_end, bar_aggregates, recompute_bars
from tickloom.operators.trades import keyed_trades, group_by_window, trade_date
from tickloom.sources.commits import BatchId
from tickloom.sources.market_tables import (
    BAR_COLUMNS,
    bar_table,
    raw_table,
    conform_to_table,
)
from tickloom.sources.scratch import materialize
from tickloom.sources.table import TableLayout, Table

# Raw table layout that also tracks the first delivery, last delivery and write count of each key.
DELIVERED_TRADES_LAYOUT = TableLayout(
    "symbol string, event_time timestamp_ntz, price double, volume bigint, "
    "first_delivery int, last_delivery int, writes bigint, write_id bigint",
    key=["symbol", "event_time"],
    version=["last_delivery", "write_id"],
    combine={"first_delivery": "min", "last_delivery": "max", "writes": "sum"},
    time="event_time",
)


def create_tables_if_missing(
    spark: SparkSession, raw_path: str, bar_path: str, price_type: str = DECIMAL_PRICE
) -> tuple[Table, Table]:
    """Create the raw and bar tables if they do not exist. Existing tables are left unchanged."""
    return raw_table(spark, raw_path, price_type), bar_table(
        spark, bar_path, price_type
    )


def load_trades(raw: Table, trade_log: DataFrame, source: str = "log") -> None:
    """Upsert logged trades into the raw table, overwriting matching rows from other sources.

    Within a log the highest ``write_id`` wins, so loads are idempotent and batches may arrive in any order.
    """
    raw.merge(_prepare_raw_writes(raw, trade_log), source=source)


def load_bars(bars: Table, bar_log: DataFrame, source: str = "log") -> None:
    """Upsert logged bars into the bar table, with the same semantics as ``load_trades``."""
    bars.merge(conform_to_table(bars, bar_log), source=source)


def append_logs(
    raw: Table,
    bars: Table,
    trade_log: DataFrame,
    bar_log: DataFrame,
    source: str = "log",
) -> None:
    """Load both logs without reading or rewriting existing rows. Intended for small, frequent batches."""
    raw.write(_prepare_raw_writes(raw, trade_log), source=source)
    bars.write(conform_to_table(bars, bar_log), source=source)


def merge_delivery(table: Table, trade_log: DataFrame, delivery_no: int) -> None:
    """Merge a numbered delivery into a ``DELIVERED_TRADES_LAYOUT`` table, skipping it if already merged."""
    delivery = F.lit(delivery_no)
    df = trade_log.withColumns(
        {
            "first_delivery": delivery,
            "last_delivery": delivery,
            "writes": F.lit(1).cast("bigint"),
        }
    )
    table.merge(df.select(*table.schema.names), BatchId(f"delivery-{delivery_no}"))


def summarize_compaction(raw_df: DataFrame, trade_log: DataFrame) -> DataFrame:
    """Summarize the compacted ``raw_df`` per symbol and date, including how many logged writes were overwritten."""
    stats = raw_df.groupBy("symbol", trade_date()).agg(
        F.count("*").alias("kept_rows"),
        F.min("event_time").alias("oldest_time"),
        F.max("event_time").alias("newest_time"),
        F.max_by("price", "event_time").alias("newest_price"),
        total_volume().alias("total_volume"),
    )
    log_counts = keyed_trades(trade_log).groupBy("symbol", trade_date()).count()
    overwritten = (F.col("count") - F.col("kept_rows")).alias("overwritten_rows")
    return stats.join(log_counts, ["symbol", "trade_date"]).select(
        *stats.columns[:3], overwritten, *stats.columns[3:]
    )


def repair_bars(
    bars: Table, trades: DataFrame, order_by: Sequence[str] = ("write_id",)
) -> None:
    """Upsert, in a single commit, the bars that the stream would have produced if no trade had arrived late."""
    _upsert_bars(
        bars,
        group_by_window(trades, BAR_SECONDS)
        .agg(*bar_aggregates(order_by))
        .withColumn("window_end", bar_end()),
    )


def backfill_bars(bars: Table, trades: DataFrame) -> DataFrame:
    """Recompute bars from ``trades`` in trade order, set non-finite bar prices to null, and upsert the result.

    Returns the table's rows with an ``outcome`` column: 'inserted', 'replaced' or 'kept'.
    """
    before_df = bars.read()
    finite_prices = {
        name: finite_or_null(F.col(name)) for name in ("avg_price", "price_change")
    }
    write_id = _upsert_bars(bars, recompute_bars(trades).withColumns(finite_prices))

    join_keys = bars.layout.key
    outcome = (
        F.when(F.col("write_id") != write_id, "kept")
        .when(F.col("existed"), "replaced")
        .otherwise("inserted")
    )
    after_df = bars.read().join(
        before_df.select(*join_keys, F.lit(True).alias("existed")), join_keys, "left"
    )
    return after_df.select(*BAR_COLUMNS, outcome.alias("outcome"))


def _prepare_raw_writes(raw: Table, trade_log: DataFrame) -> DataFrame:
    return conform_to_table(
        raw, trade_log.withColumn("write_order", F.array("write_id"))
    )


def _upsert_bars(bars: Table, recomputed_df: DataFrame) -> int:
    """Upsert bars with a ``write_id`` higher than any existing one, and return that id."""
    write_id = (
        bars.read()
        .agg(F.greatest(F.max("write_id") + 1, F.unix_micros(F.now())))
        .first()[0]
    )
    updates_df = conform_to_table(
        bars, recomputed_df.withColumn("write_id", F.lit(write_id).cast("bigint"))
    )
    bars.merge(materialize(updates_df, "recomputed-bars"), source="repair")
    return write_id
