"""Schemas and readers for the captured input tables, each stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

_LISTING_COLUMNS = (
    "symbol string, display_name string, market string, currency string, status string"
)

SCHEMAS = {
    "feed_messages": "message_id bigint, connection_id bigint, received_at timestamp_ntz, payload string",
    "trade_records": "topic_offset bigint, topic_partition bigint, appended_at timestamp_ntz, payload binary",
    "trade_log": (
        "write_id bigint, symbol string, event_time timestamp_ntz, price double, volume bigint, "
        "received_at timestamp_ntz"
    ),
    "bar_log": (
        "write_id bigint, symbol string, window_start timestamp_ntz, window_end timestamp_ntz, "
        "avg_price decimal(38,10), total_volume bigint, price_change decimal(38,10), written_at timestamp_ntz"
    ),
    "symbol_catalog": _LISTING_COLUMNS,
    "symbol_updates": f"update_id bigint, {_LISTING_COLUMNS}, effective_at timestamp_ntz",
}

# Number of partitions to use when parsing payloads. If unset, the input is not repartitioned.
PARSING_TASKS_SETTING = "spark.tickloom.parsingTasks"

# By default, Spark ignores a new file whose modification time is over a week older than the newest file's.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "1000000d"}


def capture_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_capture(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(capture_path(data_dir, name))


def read_payloads(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a capture and, if configured, repartition it for payload parsing."""
    return repartition_for_parsing(read_capture(spark, data_dir, name))


def stream_capture(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, capture_path(data_dir, name), SCHEMAS[name])


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Stream a directory of Parquet files, or a single ``.parquet`` file."""
    if path.endswith(".parquet"):
        # The streaming file source rejects a single file path, but accepts a glob that matches only that path.
        path = path.removesuffix(".parquet") + "[.]parquet"
    return (
        spark.readStream.schema(schema)
        .options(**_NO_FILE_AGE_LIMIT | options)
        .parquet(path)
    )


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if ``PARSING_TASKS_SETTING`` is set, e.g. for input with fewer row groups than cores."""
    num_tasks = df.sparkSession.conf.get(PARSING_TASKS_SETTING, None)
    return (
        df.repartition(
            int(num_tasks), *[name for name in df.columns if name != "payload"]
        )
        if num_tasks
        else df
    )
