"""Keyed tables backed by Cassandra. Requires the Spark Cassandra Connector on the classpath."""

from collections.abc import Mapping
from datetime import date
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from tickloom.functions.times import (
    from_timestamp_ltz,
    to_timestamp_ltz,
    utc_timestamp_literal,
)
from tickloom.operators.keyed import last_write_wins
from tickloom.sources.commits import BatchId
from tickloom.sources.table import TableLayout

CONNECTOR = "org.apache.spark.sql.cassandra"


class CassandraTable:
    """An existing table at ``cassandra://host[:port]/keyspace/table[?option=value]``.

    It has all ``layout`` columns except the version columns. ``column_mapping`` gives their Cassandra names
    where those differ.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        layout: TableLayout,
        column_mapping: Mapping[str, str],
    ):
        url_parts = urlsplit(url)
        keyspace, _, table = url_parts.path.strip("/").partition("/")
        if not (url_parts.netloc and keyspace and table):
            raise ValueError(f"expected cassandra://host/keyspace/table, not {url}")
        self.spark, self.layout = spark, layout
        self.schema = StructType.fromDDL(layout.columns)
        self.options = {
            "spark.cassandra.connection.host": url_parts.netloc,
            "keyspace": keyspace,
            "table": table,
        }
        self.options |= dict(parse_qsl(url_parts.query))
        self._stored = {
            name: column_mapping.get(name, name)
            for name in self.schema.names
            if name not in layout.version
        }
        self._times = [
            field.name for field in self.schema if field.dataType == TimestampNTZType()
        ]

    def holds(self, batch_id: BatchId | None) -> bool:
        """Always return False. Committed batches are not tracked, which is safe because writes are idempotent."""
        return False

    def write(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Upsert ``df``. Tasks write in arbitrary order, so rows are first deduplicated to the latest per key.

        Rows with a null key are dropped, as are rows with an empty-string partition key, which Cassandra rejects.
        """
        valid_df = df.dropna(subset=self.layout.key).where(
            F.col(self.layout.key[0]) != ""
        )
        latest_df = last_write_wins(
            valid_df, self.layout.key, self.layout.version
        ).select(*self._stored)
        latest_df = latest_df.withColumns(
            {name: to_timestamp_ltz(F.col(name)) for name in self._times}
        )
        latest_df.withColumnsRenamed(self._stored).write.format(CONNECTOR).options(
            **self.options
        ).mode("append").save()

    def read(self, since: date | None = None) -> DataFrame:
        """Read the table, excluding rows dated before ``since`` if given."""
        df = self.spark.read.format(CONNECTOR).options(**self.options).load()
        df = df.select(
            [
                F.col(stored_name).alias(name)
                for name, stored_name in self._stored.items()
            ]
        )
        if since:
            df = df.where(
                F.col(self.layout.time)
                >= to_timestamp_ltz(utc_timestamp_literal(since.isoformat()))
            )
        return df.withColumns(
            {name: from_timestamp_ltz(F.col(name)) for name in self._times}
        )
