"""Scratch storage that is accessible to all executors and survives executor failure."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import is_local
from tickloom.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHORT_LIVED: ContextVar[list[Folder]] = ContextVar("short_lived")


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in shared storage, deleted when the application or enclosing ``scratch_scope`` exits."""
    path = Folder(spark, shared_folder(spark)).make_temporary(f"tickloom-{label}")
    if (folders := _SHORT_LIVED.get(None)) is not None:
        folders.append(Folder(spark, path))
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders this thread created within the block. Intended for recurring work."""
    token = _SHORT_LIVED.set(folders := [])
    try:
        yield
    finally:
        _SHORT_LIVED.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, computing them once and truncating their lineage."""
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors for reuse within the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
