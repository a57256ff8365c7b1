"""Atomic commits for Parquet folders.

Spark writes data to a uniquely named folder; a small numbered JSON commit file then lists the folders added and
replaced, so readers never see a partial write. The commit log is split into segments, each starting with a full
snapshot of the active folders. A reader therefore needs only the latest segment.

Cleanup deletes only folders that this process both created and replaced, and only after the reader retention period.

Multiple processes may write to one dataset if renaming to an existing path fails atomically, as on HDFS. On other
file systems, use a single writer process per dataset.
"""

import json
import time
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import SparkSession

from tickloom.sources.files import Folder

# How long replaced folders are retained for queries that may still be reading them.
READER_SECONDS_SETTING = "spark.tickloom.readerSeconds"

_DEFAULT_READER_SECONDS = 3_600
_COMMITS_DIR = "_commits"
_COMMITS_PER_SEGMENT = 64

# Per dataset, maps each folder created by this process to the time it was replaced, or None if it has not been.
_LOCAL_WRITES: dict[str, dict[str, float | None]] = {}


class BatchId(NamedTuple):
    """Idempotency key for a write. Batch numbers increase monotonically per writer."""

    writer: str
    number: int = 0


class ConcurrentRewriteError(RuntimeError):
    """Another job replaced the same folders first. Nothing was committed; retry the job."""


@dataclass(frozen=True)
class Snapshot:
    """The active folders and each writer's last committed batch, as of one commit.

    ``source`` is the most recent source to write, and ``turn`` is its epoch: the commit number since which no other
    source has written.
    """

    number: int = 0
    folders: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)
    source: str | None = None
    turn: int = 0

    def holds(self, batch: BatchId | None) -> bool:
        return (
            batch is not None
            and self.last_batches.get(batch.writer, -1) >= batch.number
        )

    def turn_of(self, source: str | None) -> int:
        """Return the epoch for the next write from ``source``."""
        return self.turn if source == self.source else self.number + 1

    def followed_by(self, delta: "Snapshot", replaced: Collection[str]) -> "Snapshot":
        folders = [
            folder for folder in self.folders if folder not in replaced
        ] + delta.folders
        return Snapshot(
            delta.number,
            folders,
            self.last_batches | delta.last_batches,
            delta.source,
            delta.turn,
        )


class CommitLog:
    """Commit log for the dataset at ``path``. Folder names are relative to that path."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Folder(spark, path)
        self._reader_seconds = float(
            spark.conf.get(READER_SECONDS_SETTING, str(_DEFAULT_READER_SECONDS))
        )
        self._made = _LOCAL_WRITES.setdefault(self.root.path, {})
        self._seen = Snapshot()

    def latest(self) -> Snapshot:
        """Return the latest snapshot."""
        snapshot = self._seen
        segments = self.root.names(_COMMITS_DIR) if self.root.has(_COMMITS_DIR) else []
        for segment_start in map(int, reversed(segments)):
            if segment_start > snapshot.number and self.root.has(
                _commit_path(segment_start)
            ):
                snapshot = Snapshot(segment_start - 1)
                break
        while self.root.has(commit_file := _commit_path(snapshot.number + 1)):
            delta, replaced = json.loads(self.root.read(commit_file))
            base = snapshot if snapshot.number % _COMMITS_PER_SEGMENT else Snapshot()
            snapshot = base.followed_by(Snapshot(**delta), set(replaced))
        self._seen = snapshot
        return snapshot

    def new_folder(self, prefix: str) -> str:
        folder = f"{prefix}-{uuid.uuid4().hex}"
        self._made[folder] = None
        return folder

    def locate(self, folder: str) -> str:
        return f"{self.root.path}/{folder}"

    def commit(
        self,
        add: Collection[str],
        replace: Collection[str] = (),
        batch: BatchId | None = None,
        source: str | None = None,
    ) -> None:
        """Atomically commit ``add`` in place of ``replace``, retrying on top of any concurrent commits."""
        replaced = set(replace)
        while not (current := self.latest()).holds(batch):
            if not replaced.issubset(current.folders):
                raise ConcurrentRewriteError(
                    f"{self.root.path} was rewritten by another job"
                )
            commit_source = source or current.source
            batches = dict([batch] if batch else [])
            delta = Snapshot(
                current.number + 1,
                list(add),
                batches,
                commit_source,
                current.turn_of(commit_source),
            )
            updated = current.followed_by(delta, replaced)
            if (
                self._publish(delta, replaced)
                if current.number % _COMMITS_PER_SEGMENT
                else self._open_volume(updated)
            ):
                self._seen = updated
                self._release(replaced, updated)
                return

    def unused_folders(self) -> list[str]:
        """Return paths not referenced by the latest snapshot: replaced, orphaned or still being written."""
        active_ids = set(map(_get_write_id, self.latest().folders))
        return [
            self.locate(name)
            for name in self.root.names()
            if name not in active_ids and not name.startswith("_")
        ]

    def _publish(self, delta: Snapshot, replaced: Collection[str] = ()) -> bool:
        return self.root.create(
            _commit_path(delta.number), json.dumps([asdict(delta), sorted(replaced)])
        )

    def _open_volume(self, snapshot: Snapshot) -> bool:
        segment = _segment_path(snapshot.number)
        previous_segment = _segment_path(snapshot.number - 1)
        self.root.make(segment)
        if committed := self._publish(snapshot):
            self._made[segment] = None
            if previous_segment in self._made:
                self._made[previous_segment] = time.monotonic()
        return committed

    def _release(self, replaced: Collection[str], current: Snapshot) -> None:
        """Mark this process's replaced folders for deletion, and delete those past the retention period."""
        now = time.monotonic()
        active_ids = set(map(_get_write_id, current.folders))
        for folder in replaced:
            if (write_id := _get_write_id(folder)) in self._made:
                self._made[folder if write_id in active_ids else write_id] = now
        for folder, replaced_at in list(self._made.items()):
            if replaced_at is not None and now - replaced_at >= self._reader_seconds:
                self.root.remove(folder)
                self._made.pop(folder, None)


def _get_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _segment_path(commit_number: int) -> str:
    return f"{_COMMITS_DIR}/{commit_number - (commit_number - 1) % _COMMITS_PER_SEGMENT:012d}"


def _commit_path(commit_number: int) -> str:
    return f"{_segment_path(commit_number)}/{commit_number:012d}.json"
