"""The raw trade table and the 5-second bar table, shared by streaming jobs, batch loads and the dashboard.

Each table stores prices either as doubles, which preserve NaN, or as decimals. The type is chosen when
the table is created, and every writer casts to it. Streaming jobs and the dashboard also support
Cassandra as the backend for both tables.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.prices import DECIMAL_PRICE, to_decimal_price
from tickloom.sources.cassandra import CassandraTable
from tickloom.sources.table import TableLayout, Table

PRICE_TYPES = ("double", DECIMAL_PRICE)
RAW_COLUMNS = ["symbol", "event_time", "price", "volume"]
BAR_COLUMNS = [
    "symbol",
    "window_start",
    "window_end",
    "avg_price",
    "total_volume",
    "price_change",
]

Store = Table | CassandraTable


def _raw_layout(price_type: str) -> TableLayout:
    return TableLayout(
        f"symbol string, event_time timestamp_ntz, price {price_type}, volume bigint, write_order array<bigint>",
        key=["symbol", "event_time"],
        version=["write_order"],
        time="event_time",
        shared=True,
    )


def _bar_layout(price_type: str, counted: bool = False) -> TableLayout:
    return TableLayout(
        f"symbol string, window_start timestamp_ntz, window_end timestamp_ntz, avg_price {price_type}, "
        f"total_volume bigint, price_change {price_type}, write_id bigint"
        + ", trades bigint" * counted,
        key=["symbol", "window_start"],
        version=["write_id"],
        time="window_start",
        shared=True,
    )


def raw_table(spark: SparkSession, path: str, price_type: str = "double") -> Table:
    """Open or create the raw table, which keeps the last trade written per symbol and event time."""
    return Table.create(
        spark, path, _raw_layout(price_type), *map(_raw_layout, PRICE_TYPES)
    )


def bar_table(
    spark: SparkSession, path: str, price_type: str = "double", counted: bool = False
) -> Table:
    """Open or create the bar table, which keeps the last bar written per symbol and window start.

    A table created with ``counted`` also stores each bar's trade count in ``trades``, if the writer provides it.
    """
    layouts = [_bar_layout(*options) for options in product(PRICE_TYPES, (False, True))]
    return Table.create(spark, path, _bar_layout(price_type, counted), *layouts)


def raw_store(spark: SparkSession, location: str, create: bool = True) -> Store:
    """Open the raw table at a path or ``cassandra://`` URI. In Cassandra, ``event_time`` maps to ``timestamp``."""
    if location.startswith("cassandra://"):
        return CassandraTable(
            spark, location, _raw_layout(DECIMAL_PRICE), {"event_time": "timestamp"}
        )
    return raw_table(spark, location) if create else Table(spark, location)


def bar_store(spark: SparkSession, location: str, create: bool = True) -> Store:
    """Open the bar table at a path or ``cassandra://`` URI."""
    if location.startswith("cassandra://"):
        return CassandraTable(spark, location, _bar_layout(DECIMAL_PRICE), {})
    return bar_table(spark, location) if create else Table(spark, location)


def conform_to_table(table: Store, rows: DataFrame) -> DataFrame:
    """Select the table's columns from ``rows``, casting prices to the table's price type."""
    input_types = dict(rows.dtypes)

    def conform_column(name: str, target_type: str) -> Column:
        if name == "trades" and name not in input_types:
            return F.lit(None).cast(target_type).alias(name)
        if (input_types[name], target_type) == ("double", DECIMAL_PRICE):
            return to_decimal_price(F.col(name)).alias(name)
        if (input_types[name], target_type) == (DECIMAL_PRICE, "double"):
            return F.col(name).cast("double")
        return F.col(name)

    return rows.select(
        [
            conform_column(column.name, column.dataType.simpleString())
            for column in table.schema
        ]
    )
