"""Topics backed by Kafka or by a folder of Parquet files.

Publishers provide ``record_key``, ``sequence`` and ``payload``. Tasks publish in parallel, so
``sequence``, an array of integers, defines the record order within one job or micro-batch.
Consumers also get the record's position in the topic and ``write_order``, which starts with a timestamp and so
orders records across publishers: by publish time and sequence, falling back to arrival order.
"""

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import epoch_micros, from_timestamp_ltz
from tickloom.sources.captures import SCHEMAS, repartition_for_parsing, stream_parquet
from tickloom.sources.files import Folder
from tickloom.streaming.runner import Run, to_parquet

Consumer = Callable[[DataFrame, Run], StreamingQuery]

_FOLDER_SCHEMA = f"record_key string, sequence array<bigint>, published_micros bigint, {SCHEMAS['trade_records']}"
_STARTED = "_started"


@dataclass(frozen=True)
class FolderTopic:
    """A folder of published records or a capture of a topic. Streaming writes are exactly-once."""

    path: str
    options: dict[str, str] = field(default_factory=dict)

    def publish(self, records: DataFrame) -> None:
        if Folder(records.sparkSession, self.path).has("_spark_metadata"):
            raise ValueError(
                f"{self.path} belongs to a stream, and its readers would not see other records"
            )
        _with_publish_time(records).write.mode("append").parquet(self.path)

    def publish_stream(self, records: DataFrame, run: Run) -> StreamingQuery:
        return to_parquet(_with_publish_time(records), self.path, run)

    def read(self, spark: SparkSession) -> DataFrame:
        return _with_write_order(spark.read.schema(_FOLDER_SCHEMA).parquet(self.path))

    def consume(
        self,
        spark: SparkSession,
        consumer: Consumer,
        run: Run,
        from_latest: bool = False,
    ) -> StreamingQuery:
        """Start a consumer. With ``from_latest``, skip existing records on the first start only."""
        file_stream = stream_parquet(spark, self.path, _FOLDER_SCHEMA, **self.options)
        checkpoint_dir = Folder(spark, run.progress)
        if not checkpoint_dir.has(_STARTED):
            if from_latest and not run.has_begun(spark):
                # The first batch checkpoints the whole backlog as processed without opening any files. If it was
                # planned before a failure, only that batch is replayed. The marker file covers an empty topic.
                empty_stream = _with_write_order(
                    file_stream.where(F.col("_metadata.file_size") < 0)
                )
                consumer(empty_stream, replace(run, one_batch=True)).awaitTermination()
            checkpoint_dir.create(_STARTED, "")
        return consumer(_with_write_order(repartition_for_parsing(file_stream)), run)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic accessed through Spark's connector. Writes are at-least-once: retried tasks may add duplicates."""

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def source_options(self, from_latest: bool = False) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest" if from_latest else "earliest",
            "includeHeaders": "true",
        } | self.options

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
        } | self.options

    def publish(self, records: DataFrame) -> None:
        to_kafka_rows(records).write.format("kafka").options(
            **self.sink_options()
        ).save()

    def publish_stream(self, records: DataFrame, run: Run) -> StreamingQuery:
        writer = (
            to_kafka_rows(records)
            .writeStream.format("kafka")
            .options(**self.sink_options())
        )
        return run.start(records.sparkSession, writer)

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_rows(
            spark.read.format("kafka").options(**self.source_options()).load()
        )

    def consume(
        self,
        spark: SparkSession,
        consumer: Consumer,
        run: Run,
        from_latest: bool = False,
    ) -> StreamingQuery:
        """Start a consumer. With ``from_latest``, skip existing records on the first start only."""
        rows = (
            spark.readStream.format("kafka")
            .options(**self.source_options(from_latest))
            .load()
        )
        return consumer(from_kafka_rows(rows), run)


Topic = FolderTopic | KafkaTopic


def open_topic(location: str) -> Topic:
    """Open a Kafka topic at ``kafka://host:port[,host:port]/name``, or a folder topic at any other path.

    Both accept Spark source options as a query string, such as ``?maxFilesPerTrigger=100``.
    """
    address, _, query = location.partition("?")
    parts = urlsplit(address)
    options = dict(parse_qsl(query))
    if parts.scheme == "kafka":
        return KafkaTopic(parts.netloc, parts.path.strip("/"), options)
    return FolderTopic(address, options)


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink schema, with the sequence and publish time as headers."""
    metadata = {
        "sequence": F.to_json("sequence"),
        "published_micros": F.col("published_micros").cast("string"),
    }
    headers = [
        F.struct(F.lit(name).alias("key"), col.cast("binary").alias("value"))
        for name, col in metadata.items()
    ]
    return _with_publish_time(records).select(
        F.col("record_key").cast("binary").alias("key"),
        F.col("payload").alias("value"),
        F.array(*headers).alias("headers"),
    )


def from_kafka_rows(rows: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the topic record schema."""

    def get_header(name: str) -> Column:
        return F.get(F.filter("headers", lambda header: header["key"] == name), 0)[
            "value"
        ].cast("string")

    records = rows.select(
        F.col("key").cast("string").alias("record_key"),
        F.from_json(get_header("sequence"), "array<bigint>").alias("sequence"),
        get_header("published_micros").try_cast("bigint").alias("published_micros"),
        F.col("offset").alias("topic_offset"),
        F.col("partition").cast("bigint").alias("topic_partition"),
        from_timestamp_ltz(F.col("timestamp")).alias("appended_at"),
        F.col("value").alias("payload"),
    )
    return _with_write_order(records)


def _with_publish_time(records: DataFrame) -> DataFrame:
    """Add the publish time. Spark evaluates it once per job and reuses it when a micro-batch is replayed."""
    return records.select(
        "record_key",
        "sequence",
        F.unix_micros(F.now()).alias("published_micros"),
        "payload",
    )


def _with_write_order(records: DataFrame) -> DataFrame:
    appended_micros = epoch_micros(F.col("appended_at"))
    publish_order = F.concat(
        F.array(F.coalesce("published_micros", appended_micros)), "sequence"
    )
    arrival_order = F.array(appended_micros, "topic_partition", "topic_offset")
    return records.withColumn("write_order", F.coalesce(publish_order, arrival_order))
