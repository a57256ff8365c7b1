"""Materialized intermediate results, and resources cached across tasks on each Python worker."""

from collections.abc import Callable
from typing import Generic, Self, TypeVar

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.files import Folder
from tickloom.sources.scratch import scratch_folder

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both the JVM and the Python workers retain off-heap memory sized to the largest batch they have processed.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}

Built = TypeVar("Built")


class Workspace:
    """Materializes an operator's intermediate results as Parquet on shared storage, so they survive executor loss.

    Shuffle files are cleaned up after each step is written. Intermediate tables are deleted when the ``with`` block
    exits.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._label = label
        self._steps = 0

    def __enter__(self) -> Self:
        self._folder = Folder(self._spark, scratch_folder(self._spark, self._label))
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``. The result is valid only inside the ``with`` block."""
        self._steps += 1
        return self._write(df, f"{self._folder.path}/step-{self._steps}")

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``. The result is valid until the application ends."""
        return self._write(df, f"{scratch_folder(self._spark, self._label)}/result")

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        conf = self._spark.conf
        original_settings = {key: conf.get(key) for key in _STEP_SETTINGS}
        try:
            for key, value in _STEP_SETTINGS.items():
                conf.set(key, value)
            df.write.parquet(path)
        finally:
            for key, value in original_settings.items():
                conf.set(key, value)
        return self._spark.read.schema(df.schema).parquet(path)


class WorkerResource(Generic[Built]):
    """A resource built lazily from a broadcast vocabulary file, once per Python worker."""

    def __init__(
        self, spark: SparkSession, path: str, factory: Callable[[bytes], Built]
    ):
        with open(path, "rb") as file:
            self._shared = spark.sparkContext.broadcast({"content": file.read()})
        self._build = factory

    def get(self) -> Built:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["content"])
        return cache["built"]
