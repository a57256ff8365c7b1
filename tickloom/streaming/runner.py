"""Start streaming queries, connect them to sinks and await their termination."""

import json
import threading
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.session import is_local
from tickloom.sources.commits import BatchId
from tickloom.sources.files import Folder
from tickloom.sources.market_tables import Store
from tickloom.sources.scratch import scratch_scope
from tickloom.streaming.deliveries import Inbox

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_STREAM_DEFAULTS = {
    # RocksDB keeps state off-heap and lets it exceed memory; each batch checkpoints only the changelog.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Without this, session windows shuffle every trade of a heavily traded symbol to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_COUNT_STATE_SETTING = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
_LOCAL_DISK_DEFAULTS = {
    # The local file system renames atomically and maintains its own checksums.
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
# A running batch can only get its watermark from the checkpoint's offset log. This is the supported log format.
_OFFSETS_VERSION = "v1"
_WATERMARK_FIELD = "batchWatermarkMs"
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Run:
    """Run configuration for a streaming query.

    Attributes:
        progress: the checkpoint location. A query resumes from any offsets and state stored there.
        until_done: stop after processing all available input instead of running indefinitely.
        every: the processing-time trigger interval for a query that runs indefinitely.
        counts_state: report the number of state store rows, which costs a lookup before every write.
        one_batch: stop after a single batch: the uncommitted batch if there is one, otherwise all available input.
    """

    progress: str
    until_done: bool = False
    every: str = "0 seconds"
    counts_state: bool = False
    one_batch: bool = False

    def part(self, name: str) -> "Run":
        """Return a copy with its own checkpoint subdirectory, for one of a job's queries."""
        return replace(self, progress=f"{self.progress}/{name}")

    def has_begun(self, spark: SparkSession) -> bool:
        """Return whether the query has committed at least one batch."""
        checkpoint = Folder(spark, self.progress)
        return checkpoint.has("commits") and any(
            name.isdigit() for name in checkpoint.names("commits")
        )

    def watermark_ms(self, spark: SparkSession, batch_no: int) -> int:
        """Read a recent batch's eviction watermark from the offset log, which Spark writes before the batch runs."""
        if batch_no < 0:
            return 0
        version, metadata, *_ = (
            Folder(spark, self.progress).read(f"offsets/{batch_no}").splitlines()
        )
        if version != _OFFSETS_VERSION or f'"{_WATERMARK_FIELD}"' not in metadata:
            raise RuntimeError(
                f"cannot read the watermark from offsets of version {version} in {self.progress}"
            )
        return json.loads(metadata)[_WATERMARK_FIELD]

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query, applying the library's defaults for any settings not set on the session."""
        trigger = (
            {"availableNow": True}
            if self.until_done
            else {"processingTime": self.every}
        )
        if self.one_batch:
            trigger = {"once": True}
        defaults = _stream_defaults(spark, self.progress)
        with _START_LOCK:
            missing = {
                name: value
                for name, value in defaults.items()
                if spark.conf.get(name, None) is None
            }
            with _temporary_settings(
                spark, missing | {_COUNT_STATE_SETTING: str(self.counts_state).lower()}
            ):
                return (
                    writer.option("checkpointLocation", self.progress)
                    .trigger(**trigger)
                    .start()
                )


def _stream_defaults(spark: SparkSession, checkpoint_path: str) -> dict[str, str]:
    if not is_local(spark):
        return _STREAM_DEFAULTS
    # The default 200 shuffle partitions would open 200 state stores on one machine, and they are never coalesced.
    defaults = _STREAM_DEFAULTS | {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return (
        defaults | _LOCAL_DISK_DEFAULTS
        if Folder(spark, checkpoint_path).is_on_local_disk()
        else defaults
    )


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so it keeps the overrides."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, BatchId], None],
    final_sink: Store | Inbox,
    run: Run,
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch, with a batch ID that is stable across replays.

    A replayed batch is skipped if it was already committed to ``final_sink``, the last sink ``handler`` writes to.
    """

    def process_batch(df: DataFrame, batch_no: int) -> None:
        # The query ID is stored in the checkpoint, so batch numbers that restart in a new checkpoint get a new ID.
        batch_id = BatchId(
            df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
            or run.progress,
            batch_no,
        )
        if final_sink.holds(batch_id):
            drain_batch(df)
        else:
            with scratch_scope():
                handler(df, batch_id)

    return run.start(
        stream.sparkSession, stream.writeStream.foreachBatch(process_batch)
    )


def drain_batch(df: DataFrame) -> None:
    """Evaluate a micro-batch and discard the output, so that the query's state store is still updated."""
    df.write.format("noop").mode("append").save()


def to_table(
    stream: DataFrame,
    table: Store,
    run: Run,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Apply ``transform`` to each micro-batch and write the result to ``table`` exactly once."""
    return for_each_batch(
        stream, lambda df, batch_id: table.write(transform(df), batch_id), table, run
    )


def to_parquet(stream: DataFrame, path: str, run: Run) -> StreamingQuery:
    """Append each micro-batch exactly once to a directory that ``spark.read.parquet`` can read."""
    return run.start(
        stream.sparkSession, stream.writeStream.format("parquet").option("path", path)
    )


def run_concurrently(
    *query_factories: Callable[[], StreamingQuery],
    watch: Callable[[StreamingQuery], None] | None = None,
) -> None:
    """Run queries concurrently until all terminate. If one fails, stop the others and raise its error."""
    queries = []
    try:
        for start_query in query_factories:
            queries.append(start_query())
        active = deque(queries)
        while active:
            query = active.popleft()
            if not query.awaitTermination(1):
                active.append(query)
            if watch:
                watch(query)
    finally:
        for query in queries:
            query.stop()
