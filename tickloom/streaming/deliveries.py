"""Feed a stream with numbered deliveries of Parquet files, such as one capture per day."""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import utc_timestamp_literal
from tickloom.sources.captures import stream_parquet
from tickloom.sources.commits import BatchId
from tickloom.sources.files import Folder

_PARTITION_PREFIX = "delivery_no="
# A delivery may have only a few files. Small row groups let several tasks read each file in parallel.
_ROW_GROUP_BYTES = 4 * 1024 * 1024


def split_by_time(
    df: DataFrame, time_col: str, boundaries: Sequence[str]
) -> list[DataFrame]:
    """Split ``df`` at the ISO timestamps ``boundaries`` into half-open ranges, the first and last unbounded."""
    at_or_after = [
        F.lit(True),
        *(F.col(time_col) >= utc_timestamp_literal(ts) for ts in boundaries),
        F.lit(False),
    ]
    return [df.where(start & ~end) for start, end in pairwise(at_or_after)]


@dataclass(frozen=True)
class Inbox:
    """A folder with one subfolder ``delivery_no=N`` per delivery. Its rows have ``columns`` and that number."""

    spark: SparkSession
    path: str
    columns: str

    def delivery(self, delivery_no: int) -> DataFrame:
        return self.spark.read.schema(self.columns).parquet(
            f"{self.path}/{_folder_name(delivery_no)}"
        )

    def stream(self) -> DataFrame:
        return stream_parquet(self.spark, self.path, f"{self.columns}, delivery_no int")

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.columns)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def holds(self, batch_id: BatchId) -> bool:
        """Return whether a micro-batch has already been delivered."""
        return Folder(self.spark, self.path).has(_folder_name(self.number_of(batch_id)))

    def number_of(self, batch_id: BatchId) -> int:
        """Return a micro-batch's delivery number. A query with a new checkpoint continues after the last delivery."""
        inbox = Folder(self.spark, self.path)
        marker = f"_first-of-{batch_id.writer}"
        if not inbox.has(marker):
            existing = [
                int(name.removeprefix(_PARTITION_PREFIX))
                for name in inbox.names()
                if name.startswith(_PARTITION_PREFIX)
            ]
            inbox.create(marker, str(max(existing, default=0) + 1))
        return int(inbox.read(marker)) + batch_id.number

    def deliver(self, df: DataFrame, delivery_no: int) -> None:
        """Write a delivery atomically by staging it and moving it into place."""
        inbox = Folder(self.spark, self.path)
        staging = Folder(self.spark, f"{self.path}/_waiting-{uuid.uuid4().hex}")
        df.write.parquet(f"{staging.path}/{_folder_name(delivery_no)}")
        staging.move(_folder_name(delivery_no), inbox)
        staging.remove()

    def replay(
        self, df: DataFrame, time_col: str, boundaries: Sequence[str]
    ) -> Iterator[int]:
        """Replay a capture split as in ``split_by_time``, yielding each delivery number once its files have landed."""
        inbox = Folder(self.spark, self.path)
        staging = Folder(self.spark, f"{self.path}/_waiting-{uuid.uuid4().hex}")
        at_or_after = [
            (F.col(time_col) >= utc_timestamp_literal(ts)).cast("int")
            for ts in boundaries
        ]
        writer = df.withColumn(
            "delivery_no", sum(at_or_after, F.lit(1))
        ).write.partitionBy("delivery_no")
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(staging.path)
        for delivery_no in range(1, len(boundaries) + 2):
            staging.make(_folder_name(delivery_no))
            staging.move(_folder_name(delivery_no), inbox)
            yield delivery_no


def _folder_name(delivery_no: int) -> str:
    return f"{_PARTITION_PREFIX}{delivery_no}"
