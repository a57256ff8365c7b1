"""SparkSession setup for the CLI, and helpers for inspecting any session."""

from pyspark.sql import SparkSession

from tickloom.functions.json_values import ALLOW_DUPLICATE_KEYS_SETTING

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    ALLOW_DUPLICATE_KEYS_SETTING: "true",
    # Capturing the Python call site of every column expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Build a UTC session with the Spark UI disabled. Resource sizing is left to ``spark-submit`` or ``conf``."""
    builder = SparkSession.builder.appName("tickloom")
    if master:
        builder = builder.master(master)
    return builder.config(map=_DEFAULTS | (conf or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def task_count(spark: SparkSession) -> int:
    """Return a task count that uses all cores, for work Spark would otherwise partition by data size alone."""
    parallelism = spark.sparkContext.defaultParallelism
    return (
        parallelism
        if is_local(spark)
        else max(parallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
