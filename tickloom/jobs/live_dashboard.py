"""A live dashboard over the raw and bar tables, refreshed incrementally so that cost scales with the changed data."""

import json
import time
from dataclasses import asdict
from itertools import count, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.analytics.dashboard import (
    BAR_VALUE_COLUMNS,
    Selection,
    select_bar_points,
    select_price_points,
)
from tickloom.sources.commits import CommitLog, Snapshot
from tickloom.sources.table import Table

# Supported refresh intervals, in seconds.
MIN_REFRESH_INTERVAL = 1
DEFAULT_REFRESH_INTERVAL = 5
MAX_REFRESH_INTERVAL = 30

_SNAPSHOTS_FILE = "_snapshots.json"


class DashboardSnapshot:
    """The result of one refresh: per-symbol metrics and a snapshot of each table. Series data is never copied."""

    def __init__(self, log: CommitLog, folder: str, raw: Table, bars: Table):
        self._raw, self._bars = raw, bars
        self.snapshots = [
            Snapshot(**fields)
            for fields in json.loads(log.root.read(f"{folder}/{_SNAPSHOTS_FILE}"))
        ]
        self.totals = raw.spark.read.parquet(log.locate(folder))

    def figures(self) -> DataFrame:
        """Return row counts, this refresh's change count and latest values per non-empty symbol in the raw table."""
        last_trade = F.col("trade.event_time").alias("last_event_time"), F.col(
            "trade.price"
        ).alias("last_price")
        visible_df = self.totals.where(
            (F.col("symbol") != "") & (F.col("raw_rows") > 0)
        )
        return visible_df.select(
            "symbol", "raw_rows", "bar_rows", "changed_rows", *last_trade, "bar.*"
        )

    def prices(self, selection: Selection) -> DataFrame:
        raw_df = self._raw.read(selection.first_date, self.snapshots[0])
        return select_price_points(raw_df, selection).orderBy("symbol", "event_time")

    def bars(self, selection: Selection) -> DataFrame:
        bars_df = self._bars.read(selection.first_date, self.snapshots[1]).drop(
            "write_id"
        )
        return select_bar_points(bars_df, selection).orderBy("symbol", "window_start")


class LiveDashboard:
    """Maintains the latest dashboard snapshot of the ``raw`` and ``bars`` tables at ``path``."""

    def __init__(self, spark: SparkSession, path: str, raw: Table, bars: Table):
        self.log = CommitLog(spark, path)
        self._tables = (raw, bars)

    def latest(self) -> DashboardSnapshot | None:
        folders = self.log.latest().folders
        return (
            DashboardSnapshot(self.log, folders[0], *self._tables) if folders else None
        )

    def refresh(self) -> DashboardSnapshot:
        """Apply the rows written since the last refresh. Recompute in full after a long gap or an expiry."""
        previous_folders = self.log.latest().folders
        previous = self.latest()
        snapshots = [table.log.latest() for table in self._tables]
        if previous and not all(
            map(Table.has_grown_from, self._tables, previous.snapshots, snapshots)
        ):
            previous = None
        raw, bars = map(
            Table.changes,
            self._tables,
            previous.snapshots if previous else [Snapshot()] * 2,
            snapshots,
        )

        counts = _to_change_counts(
            raw, "raw_rows", F.struct("event_time", "price").alias("trade")
        )
        counts = counts.unionByName(
            _to_change_counts(
                bars,
                "bar_rows",
                F.struct("window_start", *BAR_VALUE_COLUMNS).alias("bar"),
            ),
            True,
        )
        if previous:
            counts = counts.unionByName(
                previous.totals.withColumn("changed_rows", F.lit(0))
            )
        totals = counts.groupBy("symbol").agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("raw_rows", "bar_rows", "changed_rows")
            ],
            F.max_by("trade", F.struct("trade.event_time", "changed_rows")).alias(
                "trade"
            ),
            F.max_by("bar", F.struct("bar.window_start", "changed_rows")).alias("bar"),
        )
        folder = self.log.new_folder("refresh")
        totals.write.parquet(self.log.locate(folder))
        self.log.root.create(
            f"{folder}/{_SNAPSHOTS_FILE}",
            json.dumps([asdict(snapshot) for snapshot in snapshots]),
        )
        self.log.commit([folder], replace=previous_folders)
        return DashboardSnapshot(self.log, folder, *self._tables)

    def keep_current(
        self,
        interval: float = DEFAULT_REFRESH_INTERVAL,
        max_refreshes: int | None = None,
    ) -> None:
        """Start a refresh every ``interval`` seconds, ``max_refreshes`` times or indefinitely if None."""
        if not MIN_REFRESH_INTERVAL <= interval <= MAX_REFRESH_INTERVAL:
            raise ValueError(
                f"the interval must be {MIN_REFRESH_INTERVAL} to {MAX_REFRESH_INTERVAL} seconds, not {interval}"
            )
        next_refresh_time = time.monotonic()
        for _ in islice(count(), max_refreshes):
            time.sleep(max(0.0, next_refresh_time - time.monotonic()))
            next_refresh_time = time.monotonic() + interval
            self.refresh()


def _to_change_counts(changes: DataFrame, count_col: str, values: Column) -> DataFrame:
    return changes.select(
        "symbol",
        F.col("is_new").cast("int").alias(count_col),
        F.lit(1).alias("changed_rows"),
        values,
    )
