"""Parquet tables with a declared schema, an optional primary key and atomic writes.

``write`` appends a batch without shuffling or reading existing data, and ``read`` resolves duplicate keys
(merge-on-read). When a date partition has eight folders in one tier, the writer compacts them into one folder in the
next tier. Folder count and write amplification therefore grow only logarithmically with a partition's writes. ``merge``
and ``compact`` rewrite whole partitions in sorted order, after which they are read with a plain scan.
"""

import json
from collections import Counter, defaultdict
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.times import epoch_micros, utc_timestamp_literal
from tickloom.operators.keyed import UpsertSpec
from tickloom.operators.skew import prefilter_by_keys
from tickloom.sources.commits import (
    BatchId,
    CommitLog,
    ConcurrentRewriteError,
    Snapshot,
)
from tickloom.sources.files import Folder

_LAYOUT_FILE = "_layout.json"
_FOLDERS_PER_TIER = 8
_DATE = "date"
_RECENCY_RANK = "_newest_first"
_SOURCE, _TURN = "_source", "_turn"
_TIER = "tier"
_MERGED = "merged"


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, upsert rules and partitioning.

    Attributes:
        columns: the schema, as a DDL string.
        key: the primary key columns. Without a key, all written rows are kept.
        version: the version columns. Among one source's writes to a key, the highest version wins regardless of
            arrival order.
        combine: columns that are instead aggregated with 'sum', 'min' or 'max' over a key's writes.
        time: the timestamp column used to partition the table by date and to sort rows newest first.
        shared: whether multiple sources write to the table. Their versions are not comparable, so writes are ordered
            by epoch (``_turn``): an epoch lasts until another source writes, and later epochs take precedence.
    """

    columns: str
    key: list[str] = field(default_factory=list)
    version: list[str] = field(default_factory=list)
    combine: dict[str, str] = field(default_factory=dict)
    time: str | None = None
    shared: bool = False


class Table:
    """An existing table. Use ``Table.create`` if it may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.log = CommitLog(spark, _as_folder(path))
        if not self.log.root.has(_LAYOUT_FILE):
            raise FileNotFoundError(f"there is no table at {path}")
        self.layout = layout = TableLayout(
            **json.loads(self.log.root.read(_LAYOUT_FILE))
        )
        self.schema = StructType.fromDDL(layout.columns)
        self._stored = StructType.fromDDL(
            layout.columns + f", {_SOURCE} string, {_TURN} bigint" * layout.shared
        )
        self._upsert = UpsertSpec(
            layout.key, [_TURN] * layout.shared + layout.version, layout.combine
        )

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        *compatible_layouts: TableLayout,
    ) -> "Table":
        """Open or create the table. An existing table must match ``layout`` or one of ``compatible_layouts``."""
        folder = Folder(spark, _as_folder(path))
        if not folder.has(_LAYOUT_FILE):
            folder.create(_LAYOUT_FILE, json.dumps(asdict(layout)))
        table = cls(spark, path)
        if table.layout not in (layout, *compatible_layouts):
            raise ValueError(f"the table at {path} has another layout: {table.layout}")
        return table

    def holds(self, batch: BatchId | None) -> bool:
        """Return whether ``batch`` has already been committed."""
        return batch is not None and self.log.latest().holds(batch)

    def read(
        self, since: date | None = None, snapshot: Snapshot | None = None
    ) -> DataFrame:
        """Read a recent ``snapshot`` (default: latest), isolated from later writes. Prune dates before ``since``."""
        folders = (snapshot or self.log.latest()).folders
        if since and self.layout.time:
            folders = [
                folder
                for folder in folders
                if _partition_date(folder) >= since.isoformat()
            ]
        return self._read(folders).drop(_SOURCE, _TURN)

    def read_dates_of(self, rows: DataFrame) -> DataFrame:
        """Read the partitions for the dates present in ``rows``."""
        return self._read(self._folders_touched_by(rows)).drop(_SOURCE, _TURN)

    def has_grown_from(self, before: Snapshot, after: Snapshot) -> bool:
        """Return whether ``changes`` can be computed: no partition was dropped and all replaced folders still exist."""
        replaced = set(before.folders).difference(after.folders)
        dates = set(map(_partition_date, after.folders))
        return all(
            _partition_date(folder) in dates and self.log.root.has(folder)
            for folder in replaced
        )

    def changes(self, before: Snapshot, after: Snapshot) -> DataFrame:
        """Return the rows inserted or updated between two snapshots, with ``is_new`` marking inserts."""
        added = sorted(set(after.folders).difference(before.folders))
        dates = set(map(_partition_date, added))
        key = self.layout.key
        version = F.struct(*self._upsert.version)
        old_rows = self._scan(
            [folder for folder in before.folders if _partition_date(folder) in dates]
        )
        old_versions = (
            prefilter_by_keys(old_rows, self._scan(added), key)
            .groupBy(*key)
            .agg(F.max(version).alias("rival"))
        )
        candidates = (
            self._read(added)
            .join(old_versions, key, "left")
            .withColumn("is_new", F.col("rival").isNull())
        )
        return candidates.where(F.col("is_new") | (version > F.col("rival"))).select(
            *self.schema.names, "is_new"
        )

    def write(
        self, rows: DataFrame, batch: BatchId | None = None, source: str = "stream"
    ) -> None:
        """Upsert ``rows``, or append them if the table has no key."""
        rows = self._checked(rows, source)
        if self.holds(batch):
            return
        if added := self._store(self._with_order(rows), f"{_TIER}0"):
            self.log.commit(added, batch=batch, source=source)
            # A conflict means another job already rewrote these folders, so compaction can be skipped.
            with suppress(ConcurrentRewriteError):
                self._fold_full_tiers()

    def merge(
        self, rows: DataFrame, batch: BatchId | None = None, source: str = "log"
    ) -> None:
        """Upsert ``rows`` by rewriting the affected date partitions, sorted and deduplicated by key.

        The source's existing rows for the same keys are promoted to its current epoch, so its highest version wins
        even if other sources wrote in between.
        """
        rows = self._checked(rows, source)
        if self.holds(batch):
            return
        folders = self._folders_touched_by(rows)
        source_window = Window.partitionBy(*self._order(), _SOURCE)
        overrides = (
            {_TURN: F.max(_TURN).over(source_window)}
            if self.layout.shared and folders
            else {}
        )
        self.log.commit(
            self._rewritten(folders, rows, **overrides), folders, batch, source
        )

    def overwrite(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Replace the table's contents with ``rows``."""
        snapshot = self.log.latest()
        rows = self._with_order(self._checked(rows, snapshot.source))
        self.log.commit(self._store(rows, f"{_TIER}0"), snapshot.folders, batch)

    def compact(self) -> None:
        """Rewrite the date partitions that contain unmerged writes."""
        folders = self.log.latest().folders
        dates = _dates_to_compact(folders)
        if folders := [
            folder for folder in folders if _partition_date(folder) in dates
        ]:
            self.log.commit(self._rewritten(folders, self._scan([])), folders)

    def expire(self, cutoff: datetime, archive: "Table | None" = None) -> None:
        """Delete rows older than ``cutoff``, first upserting them into ``archive`` if given. Safe to retry on failure.

        Fully expired partitions are dropped without a scan. The cutoff's partition is rewritten, unless the cutoff
        is exactly midnight.
        """
        day = cutoff.date().isoformat()
        folders = self.log.latest().folders
        boundary = [
            folder
            for folder in folders
            if _partition_date(folder) == day and cutoff.time() > datetime.min.time()
        ]
        if not (
            affected := [folder for folder in folders if _partition_date(folder) < day]
            + boundary
        ):
            return
        is_expired = F.col(self.layout.time) < utc_timestamp_literal(cutoff)
        if archive:
            archive.write(self._read(affected).drop(_SOURCE, _TURN).where(is_expired))
        self.log.commit(
            (
                self._rewritten(boundary, self._scan([]), only=~is_expired)
                if boundary
                else []
            ),
            affected,
        )

    def _read(self, folders: list[str]) -> DataFrame:
        unmerged_dates = _dates_to_compact(folders) if self.layout.key else set()
        merged_rows = self._scan(
            [
                folder
                for folder in folders
                if _partition_date(folder) not in unmerged_dates
            ]
        )
        if not unmerged_dates:
            return merged_rows
        unmerged_rows = self._scan(
            [folder for folder in folders if _partition_date(folder) in unmerged_dates]
        )
        return self._upsert.settle(unmerged_rows).unionByName(merged_rows)

    def _folders_touched_by(self, rows: DataFrame) -> list[str]:
        folders = self.log.latest().folders
        if not (folders and self.layout.time):
            return folders
        dates = (
            self._with_order(rows)
            .select(_DATE)
            .distinct()
            .select(F.col(_DATE).cast("string"))
        )
        existing_dates = list({_partition_date(folder) for folder in folders})
        affected_dates = {
            row[0] for row in dates.where(F.col(_DATE).isin(existing_dates)).collect()
        }
        return [
            folder for folder in folders if _partition_date(folder) in affected_dates
        ]

    def _fold_full_tiers(self, tier: int = 0) -> None:
        by_date = defaultdict(list)
        for folder in self.log.latest().folders:
            if folder.startswith(f"{_TIER}{tier}-"):
                by_date[_partition_date(folder)].append(folder)
        if to_compact := [
            folder
            for folders in by_date.values()
            if len(folders) >= _FOLDERS_PER_TIER
            for folder in folders
        ]:
            rows = self._with_order(self._read(to_compact)).hint(
                "rebalance", *self._order()[:2]
            )
            self.log.commit(self._store(rows, f"{_TIER}{tier + 1}"), to_compact)
            self._fold_full_tiers(tier + 1)

    def _rewritten(
        self,
        folders: list[str],
        rows: DataFrame,
        only: Column | str = "true",
        **overrides: Column,
    ) -> list[str]:
        """Merge ``rows`` with the data in ``folders``, write the sorted result and return the new folders."""
        unmerged_folders = [folder for folder in folders if folder.startswith(_TIER)]
        merged_rows = self._scan(
            [folder for folder in folders if folder.startswith(_MERGED)]
        ).where(only)
        rows = (
            rows.unionByName(self._scan(unmerged_folders)) if unmerged_folders else rows
        ).where(only)
        if self.layout.key:
            rows = self._with_order(
                self._upsert.settle_hot_keys(rows).unionByName(merged_rows)
            )
            rows = replace(self._upsert, key=self._order()).settle_in_order(
                rows, **overrides
            )
        else:
            rows = self._with_order(rows.unionByName(merged_rows)).hint(
                "rebalance", *self._order()[:1]
            )
        return self._store(rows, _MERGED)

    def _store(self, rows: DataFrame, prefix: str) -> list[str]:
        """Write rows prepared by ``_with_order`` to new, uncommitted folders, one per date partition."""
        folder = self.log.new_folder(prefix)
        writer = (
            (rows.sortWithinPartitions(*self._order()) if self._order() else rows)
            .drop(_RECENCY_RANK)
            .write
        )
        if not self.layout.time:
            writer.parquet(self.log.locate(folder))
            return [folder]
        writer.partitionBy(_DATE).parquet(self.log.locate(folder))
        partitions = [
            f"{folder}/{name}"
            for name in self.log.root.names(folder)
            if name.startswith(f"{_DATE}=")
        ]
        if not partitions:
            self.log.root.remove(folder)
        return partitions

    def _checked(self, rows: DataFrame, source: str | None) -> DataFrame:
        if _column_types(rows.schema) != _column_types(self.schema):
            raise ValueError(
                f"{rows.schema.simpleString()} does not fit the table's columns: {self.layout.columns}"
            )
        if self.layout.shared:
            source_epoch = self.log.latest().turn_of(source)
            rows = rows.withColumns(
                {
                    _SOURCE: F.lit(source).cast("string"),
                    _TURN: F.lit(source_epoch).cast("bigint"),
                }
            )
        return rows.select(*self._stored.names).dropna(subset=self.layout.key)

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            null_exprs = [
                f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
                for column in self._stored
            ]
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        return self.spark.read.schema(self._stored).parquet(
            *map(self.log.locate, folders)
        )

    def _order(self) -> list[str]:
        """Return the columns that define the on-disk sort order."""
        key_columns = [name for name in self.layout.key if name != self.layout.time]
        return [_DATE, *key_columns, _RECENCY_RANK] if self.layout.time else key_columns

    def _with_order(self, rows: DataFrame) -> DataFrame:
        if not self.layout.time:
            return rows
        time_col = F.col(self.layout.time)
        return rows.withColumns(
            {_DATE: time_col.cast("date"), _RECENCY_RANK: -epoch_micros(time_col)}
        )


def _as_folder(path: str) -> str:
    if path.startswith(("cassandra://", "kafka://")):
        raise ValueError(f"this needs a table in a folder and cannot serve {path}")
    return path


def _column_types(schema: StructType) -> list[tuple[str, str]]:
    return sorted((column.name, column.dataType.simpleString()) for column in schema)


def _partition_date(folder: str) -> str:
    """Return a folder's partition date, or an empty string for an unpartitioned table."""
    return folder.partition(f"/{_DATE}=")[2]


def _dates_to_compact(folders: list[str]) -> set[str]:
    counts = Counter(map(_partition_date, folders))
    return {
        _partition_date(folder)
        for folder in folders
        if folder.startswith(_TIER) or counts[_partition_date(folder)] > 1
    }
