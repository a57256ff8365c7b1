"""Tests for table storage and the jobs that load, backfill and publish tables."""

from datetime import date
from decimal import Decimal
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, collect_rows
from tests.made_up import BUSY, time_at
from tickloom.analytics.dashboard import Selection
from tickloom.functions.times import DAY
from tickloom.jobs import loads
from tickloom.jobs.catalog import StoredCatalog
from tickloom.jobs.dashboard import Dashboard
from tickloom.jobs.live_dashboard import LiveDashboard
from tickloom.jobs.reads import read_chart_points
from tickloom.operators.trades import keyed_trades
from tickloom.sources.captures import SCHEMAS, read_capture
from tickloom.sources.commits import (
    READER_SECONDS_SETTING,
    BatchId,
    ConcurrentRewriteError,
)
from tickloom.sources.market_tables import (
    BAR_COLUMNS,
    RAW_COLUMNS,
    bar_table,
    raw_table,
)
from tickloom.sources.table import TableLayout, Table

COUNTS_LAYOUT = TableLayout(
    "name string, time timestamp_ntz, label string, version int, writes bigint",
    key=["name", "time"],
    version=["version"],
    combine={"writes": "sum"},
    time="time",
)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table.create(spark, str(tmp_path / "counts"), COUNTS_LAYOUT)


@pytest.fixture(params=["write", "merge"])
def upsert(request, spark, table):
    def upsert_rows(*rows: tuple, batch: BatchId | None = None) -> None:
        getattr(table, request.param)(
            spark.createDataFrame(list(rows), COUNTS_LAYOUT.columns), batch
        )

    return upsert_rows


def read_parquet_files(folder: str) -> list[list[dict]]:
    return [
        pq.ParquetFile(path).read().to_pylist()
        for path in sorted(Path(folder).glob("*.parquet"))
    ]


def test_upsert_keeps_highest_version_row_and_drops_null_keys(table, upsert):
    upsert(
        ("A", time_at(0), None, 3, 1),
        ("A", time_at(0), "older", 1, 1),
        (None, time_at(0), "x", 1, 1),
        ("A", None, "x", 1, 1),
    )
    upsert(("A", time_at(0), "written last", 2, 1), ("", time_at(DAY), "new", 1, 1))
    expected = [("A", time_at(0), None, 3, 3), ("", time_at(DAY), "new", 1, 1)]
    assert_rows_equal(table.read(), expected)
    table.compact()
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(table.read(since=date(2024, 3, 7)), expected[1:])


def test_batch_replay_is_idempotent_after_compaction(table, upsert):
    for _ in range(2):
        upsert(("A", time_at(0), "x", 1, 1), batch=BatchId("job", 4))
        table.compact()
    upsert(("A", time_at(0), "x", 1, 10), batch=BatchId("other job", 0))
    assert_rows_equal(table.read().select("writes"), [(11,)])


def test_reads_have_snapshot_isolation(table, upsert):
    upsert(("A", time_at(0), "before", 1, 1))
    snapshot_df = table.read()
    upsert(("A", time_at(0), "after", 2, 1))
    table.compact()
    assert_rows_equal(snapshot_df.select("label"), [("before",)])


def test_write_that_fails_before_commit_is_not_visible(table, upsert, monkeypatch):
    def failing_commit(*args, **kwargs):
        raise OSError("connection lost")

    upsert(("A", time_at(0), "before", 1, 1))
    monkeypatch.setattr(table.log, "commit", failing_commit)
    with pytest.raises(OSError):
        upsert(("A", time_at(0), "after", 2, 1), ("B", time_at(DAY), "after", 2, 1))
    assert_rows_equal(table.read().select("label"), [("before",)])
    assert len(table.log.unused_folders()) == 1


def test_merge_rewrites_only_affected_date_partitions(spark, table):
    table.merge(
        spark.createDataFrame(
            [("A", time_at(0), "x", 1, 1), ("A", time_at(DAY), "x", 1, 1)],
            COUNTS_LAYOUT.columns,
        )
    )
    folders_before = set(table.log.latest().folders)
    table.merge(
        spark.createDataFrame([("B", time_at(DAY), "x", 1, 1)], COUNTS_LAYOUT.columns)
    )
    assert [
        folder[-10:]
        for folder in folders_before.intersection(table.log.latest().folders)
    ] == ["2024-03-06"]


def test_concurrent_commits_conflict_only_when_replacing_same_folder(spark, table):
    first_log = table.log
    second_log = Table(spark, table.log.root.path).log
    first_log.commit(["a"])
    second_log.commit(["b"])
    first_log.commit(["c"], replace=["a"])
    assert second_log.latest().folders == ["b", "c"]
    with pytest.raises(ConcurrentRewriteError):
        second_log.commit(["d"], replace=["a"])


def test_table_compacts_small_writes_and_deletes_unused_folders(
    spark, tmp_path, setting, monkeypatch
):
    monkeypatch.setattr("tickloom.sources.table._FOLDERS_PER_TIER", 3)
    setting(READER_SECONDS_SETTING, 0)
    table = Table.create(spark, str(tmp_path), COUNTS_LAYOUT)
    df = spark.sql(
        "SELECT 'A' name, TIMESTAMP_NTZ '2024-03-06' time, 'x' label, 1L writes"
    )
    for version in range(13):
        table.write(df.withColumn("version", F.lit(version)), BatchId("job", version))
    assert [folder.partition("-")[0] for folder in table.log.latest().folders] == [
        "tier2",
        "tier1",
        "tier0",
    ]
    assert table.log.unused_folders() == []
    assert_rows_equal(table.read(), [("A", time_at(0), "x", 12, 13)])


def test_commit_log_size_stays_bounded(spark, tmp_path, setting, monkeypatch):
    setting(READER_SECONDS_SETTING, 0)
    table = Table.create(spark, str(tmp_path), TableLayout("id bigint"))
    df = spark.range(1)
    # Only commit metadata is under test, so stub out data reads and writes.
    monkeypatch.setattr(
        table, "_store", lambda df, label: [table.log.new_folder(label)]
    )
    monkeypatch.setattr(table, "_read", lambda folders: df)
    for batch_number in range(200):
        table.write(df, BatchId("job", batch_number))
    commits = sorted(tmp_path.glob("_commits/*/*.json"))
    assert (
        len(commits) <= 64 and max(commit.stat().st_size for commit in commits) < 1_000
    )
    latest = Table(spark, str(tmp_path)).log.latest()
    assert (
        latest == table.log.latest()
        and len(latest.folders) == 4
        and latest.holds(BatchId("job", 199))
    )


def test_cleanup_preserves_folders_from_other_runs(spark, tmp_path, setting):
    setting(READER_SECONDS_SETTING, 0)
    (tmp_path / "inherited").mkdir()
    log = Table.create(spark, str(tmp_path), COUNTS_LAYOUT).log
    log.commit(["inherited"])
    log.commit([], replace=["inherited"])
    assert log.unused_folders() == [str(tmp_path / "inherited")]


def test_expire_archives_old_rows_and_preserves_open_snapshot(spark, table, tmp_path):
    rows = [
        ("A", time_at(seconds), "x", 1, 1)
        for seconds in (0, DAY + 4.999, DAY + 5, 2 * DAY)
    ]
    table.write(spark.createDataFrame(rows, COUNTS_LAYOUT.columns))
    snapshot_df = table.read()
    archive = Table.create(spark, str(tmp_path / "archive"), COUNTS_LAYOUT)
    table.expire(time_at(DAY + 5), archive)
    assert_rows_equal(archive.read(), rows[:2])
    assert_rows_equal(table.read(), rows[2:])
    assert_rows_equal(snapshot_df, rows)


def test_keyed_read_prunes_date_partitions_outside_lookback(spark, tmp_path):
    raw, bars = loads.create_tables_if_missing(
        spark, str(tmp_path / "raw"), str(tmp_path / "bars"), "double"
    )
    times = [0, DAY + 3_599.999, DAY + 3_600, 3 * DAY]
    trade_rows = [
        (i, symbol, time_at(seconds), 0.1, i, time_at(0))
        for i, seconds in enumerate(times)
        for symbol in "AB"
    ]
    loads.load_trades(raw, spark.createDataFrame(trade_rows, SCHEMAS["trade_log"]))
    selections = [Selection("A", hours=1, now=time_at(DAY + 7_200))]
    points = read_chart_points(raw, bars, selections, selections)
    assert_rows_equal(
        points,
        [
            ("A", "raw", time_at(times[i]), i - 1, Decimal("0.1"), i, None)
            for i in (2, 3)
        ],
    )
    assert not any("2024-03-06" in path for path in points.inputFiles())


def test_live_refresh_counts_changed_rows_and_preserves_earlier_snapshots(
    spark, tmp_path
):
    raw, bars = loads.create_tables_if_missing(
        spark, str(tmp_path / "raw"), str(tmp_path / "bars"), "double"
    )
    dashboard = LiveDashboard(spark, str(tmp_path / "dashboard"), raw, bars)

    def append_and_refresh(*writes: tuple[int, int]):
        rows = [
            (write_id, "A", time_at(seconds), float(write_id), 1, time_at(0))
            for write_id, seconds in writes
        ]
        logs = spark.createDataFrame(rows, SCHEMAS["trade_log"]), spark.createDataFrame(
            [], SCHEMAS["bar_log"]
        )
        loads.append_logs(raw, bars, *logs)
        return dashboard.refresh()

    def get_metrics(refresh) -> tuple:
        return tuple(
            refresh.figures().select("raw_rows", "changed_rows", "last_price").first()
        )

    first = append_and_refresh((5, 0), (6, DAY))
    # One stale write, one update and one insert.
    second = append_and_refresh((1, 0), (7, DAY), (2, 30))
    raw.compact()
    assert [*map(get_metrics, (first, second, dashboard.refresh()))] == [
        (2, 2, 6.0),
        (3, 2, 7.0),
        (3, 0, 7.0),
    ]
    assert [row.price for row in first.prices(Selection("A")).collect()] == [5.0, 6.0]
    assert [
        row.price for row in dashboard.latest().prices(Selection("A")).collect()
    ] == [5.0, 2.0, 7.0]
    raw.expire(time_at(DAY))
    assert get_metrics(dashboard.refresh())[0] == 1


def test_tables_reject_invalid_schemas_layouts_and_locations(spark, table, tmp_path):
    with pytest.raises(ValueError, match="does not fit"):
        table.write(table.read().withColumn("version", F.lit("one")))
    with pytest.raises(ValueError, match="does not fit"):
        table.merge(table.read().drop("label"))
    with pytest.raises(ValueError, match="another layout"):
        raw_table(spark, table.log.root.path)
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path / "nowhere"))
    with pytest.raises(ValueError, match="cannot serve"):
        loads.create_tables_if_missing(
            spark, "cassandra://db.example/market/trades", str(tmp_path / "bars")
        )


def test_table_creation_and_load_are_idempotent(spark, tmp_path):
    paths = str(tmp_path / "raw"), str(tmp_path / "bars")
    trade_log = spark.createDataFrame(
        [(1, "A", time_at(0), 0.1, 5, time_at(1))], SCHEMAS["trade_log"]
    )
    for _ in range(2):
        loads.load_trades(loads.create_tables_if_missing(spark, *paths)[0], trade_log)
    raw, bars = loads.create_tables_if_missing(spark, *paths)
    assert_rows_equal(
        raw.read().select(RAW_COLUMNS), [("A", time_at(0), Decimal("0.1"), 5)]
    )
    assert (
        bars.read().isEmpty()
        and dict(bars.read().dtypes)["avg_price"] == "decimal(38,10)"
    )


def test_loaded_trades_are_partitioned_by_date_and_sorted_by_symbol_then_time_desc(
    spark, odd_capture, tmp_path, as_if_huge, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    raw = raw_table(spark, str(tmp_path))
    loads.load_trades(raw, read_capture(spark, odd_capture, "trade_log"))
    for folder in raw.log.latest().folders:
        keys = [
            (row["symbol"], row["event_time"])
            for rows in read_parquet_files(raw.log.locate(folder))
            for row in rows
        ]
        assert keys == sorted(set(keys), key=lambda key: (key[0], time_at(0) - key[1]))
        assert {str(event_time.date()) for _, event_time in keys} == {folder[-10:]}


def test_merge_delivery_is_idempotent(spark, tmp_path):
    table = Table.create(spark, str(tmp_path), loads.DELIVERED_TRADES_LAYOUT)
    deliveries = {
        1: (9, "A", time_at(0), 1.0, 1, time_at(0)),
        2: (2, "A", time_at(0), None, 2, time_at(DAY)),
    }
    for delivery_number in (1, 2, 1, 2):
        loads.merge_delivery(
            table,
            spark.createDataFrame([deliveries[delivery_number]], SCHEMAS["trade_log"]),
            delivery_number,
        )
    assert_rows_equal(
        table.read().drop("write_id"), [("A", time_at(0), None, 2, 1, 2, 2)]
    )


def test_backfill_is_atomic_and_idempotent(spark, odd_capture, tmp_path):
    bars = bar_table(spark, str(tmp_path))
    loads.load_bars(bars, read_capture(spark, odd_capture, "bar_log"))
    trades = keyed_trades(read_capture(spark, odd_capture, "trade_log"))
    backfilled_rows = collect_rows(
        loads.backfill_bars(bars, trades).select(BAR_COLUMNS)
    )
    assert bars.log.latest().number == 2
    assert_rows_equal(
        loads.backfill_bars(bars, trades).select(BAR_COLUMNS), backfilled_rows
    )


def test_catalog_refresh_is_idempotent(spark, odd_capture, tmp_path):
    catalog = StoredCatalog(spark, str(tmp_path))
    updates = read_capture(spark, odd_capture, "symbol_updates")
    catalog.load(read_capture(spark, odd_capture, "symbol_catalog"))
    catalog.refresh(updates)
    assert_rows_equal(
        catalog.refresh(updates.where("update_id < 30")).select("outcome").distinct(),
        [("unchanged",)],
    )
    assert_rows_equal(
        catalog.set_aside.read(),
        collect_rows(
            updates.where("symbol IS NULL OR effective_at IS NULL").distinct()
        ),
    )


def test_dashboard_refresh_writes_sorted_series_and_replaces_previous_output(
    spark, odd_capture, tmp_path
):
    dashboard = Dashboard(spark, str(tmp_path))
    trades, bars = (
        read_capture(spark, odd_capture, name) for name in ("trade_log", "bar_log")
    )
    overview = dashboard.refresh(trades, bars).collect()
    for dataset, time_col, count_col in (
        ("prices", "event_time", "raw_rows"),
        ("bars", "window_start", "bar_rows"),
    ):
        keys = [
            (row["symbol"], row[time_col])
            for rows in read_parquet_files(dashboard.locations()[dataset])
            for row in rows
        ]
        assert keys == sorted(set(keys))
        row_counts = {
            symbol: len(list(rows))
            for symbol, rows in groupby(keys, lambda key: key[0])
        }
        assert row_counts == {
            row.symbol: row[count_col] for row in overview if row[count_col]
        }

    dashboard.refresh(trades, bars, Selection(BUSY, hours=1, now=time_at(3 * DAY)))
    datasets = dashboard.read()
    assert_rows_equal(datasets["overview"].select("symbol", "bar_rows"), [(BUSY, 0)])
    assert datasets["prices"].agg(F.min("event_time")).first()[0] >= time_at(
        3 * DAY - 3_600
    )


@pytest.mark.parametrize("hours", [-1, 0, 49])
def test_selection_rejects_lookback_outside_1_to_48_hours(hours):
    with pytest.raises(ValueError, match="look-back"):
        Selection(hours=hours, now=time_at(0))
