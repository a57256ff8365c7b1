"""Tests for watermarks, restarts and failure recovery in streaming queries."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows
from tests.made_up import add_capture_file, time_at, to_epoch_ms, record
from tickloom.analytics.averages import moving_average_by_count
from tickloom.functions.times import DAY
from tickloom.jobs import loads
from tickloom.jobs.catalog import StoredCatalog
from tickloom.operators.records import logged_trade_records
from tickloom.plans.topics import RAW_STORE_STREAM_SQL
from tickloom.sources.captures import SCHEMAS, read_capture
from tickloom.sources.commits import CommitLog
from tickloom.sources.files import Folder
from tickloom.sources.market_tables import (
    BAR_COLUMNS,
    RAW_COLUMNS,
    bar_table,
    raw_table,
)
from tickloom.sources.table import Table
from tickloom.sources.topics import FolderTopic, open_topic
from tickloom.streaming import market
from tickloom.streaming.activity import HeavySymbols, MarketActivity, TradingBursts
from tickloom.streaming.cleaning import (
    ACCEPTED_TRADES,
    QUARANTINE,
    DistinctTrades,
    start_validation,
)
from tickloom.streaming.deliveries import Inbox
from tickloom.streaming.live import LiveBars, PriceAlerts, PriceBoard, RunningTotals
from tickloom.streaming.monitoring import RUN_METRICS, BatchLog, run_monitored_bars
from tickloom.streaming.moving import MovingTotals
from tickloom.streaming.retention import RetainedTrades
from tickloom.streaming.runner import Run
from tickloom.streaming.sliding import SlidingBars


class FakeFeed:
    """A raw topic and a trade log to which tests append (symbol, price, volume, seconds) tuples."""

    def __init__(self, spark, base_dir: Path):
        self.topic = FolderTopic(str(base_dir / "topic"))
        self.inbox = Inbox(spark, str(base_dir / "log"), SCHEMAS["trade_log"])
        self.deliveries = self.rows = 0

    def publish(self, *trades: tuple | bytes) -> None:
        payloads = [
            trade if isinstance(trade, bytes) else record(*trade) for trade in trades
        ]
        add_capture_file(
            Path(self.topic.path),
            "trade_records",
            [(n, 0, time_at(n), payload) for n, payload in self._numbered(payloads)],
        )

    def deliver(self, *trades: tuple) -> int:
        """Append trades to the log with arrival times one second apart and return the delivery number."""
        self.deliveries += 1
        numbered = self._numbered(trades)
        rows = [
            (n, symbol, time_at(seconds), price, volume, time_at(n))
            for n, (symbol, price, volume, seconds) in numbered
        ]
        add_capture_file(
            Path(self.inbox.path, f"delivery_no={self.deliveries}"), "trade_log", rows
        )
        return self.deliveries

    def _numbered(self, rows):
        self.rows += len(rows)
        return enumerate(rows, self.rows - len(rows))


@pytest.fixture
def feed(spark, tmp_path) -> FakeFeed:
    return FakeFeed(spark, tmp_path)


@pytest.fixture
def run(tmp_path) -> Run:
    return Run(str(tmp_path / "progress"), until_done=True)


@pytest.fixture
def crash_after_commits(monkeypatch):
    """Return a function that makes the job fail once after N more table commits, before it checkpoints the batch."""
    original_commit = CommitLog.commit

    def schedule_crash(num_commits: int) -> None:
        remaining = iter(range(num_commits - 1))

        def commit_and_crash(*args, **kwargs):
            original_commit(*args, **kwargs)
            if next(remaining, None) is None:
                monkeypatch.setattr(CommitLog, "commit", original_commit)
                raise OSError("power cut")

        monkeypatch.setattr(CommitLog, "commit", commit_and_crash)

    return schedule_crash


def test_bars_are_emitted_once_and_open_windows_survive_restarts(
    spark, feed, run, tmp_path
):
    bars = bar_table(spark, str(tmp_path / "bars"))

    def process_trades(*trades: tuple) -> list[tuple]:
        feed.publish(*trades)
        market.start_bar_stream(feed.topic, bars, run).awaitTermination()
        return collect_rows(bars.read().select(BAR_COLUMNS))

    assert (
        process_trades(
            ("A", 1.0, 1, 1),
            ("A", 2.0, 2, 4.999),
            ("A", 3.0, 3, 5),
            ("B", 1.0, 1, 14.999),
        )
        == []
    )
    first_bar = ("A", time_at(0), time_at(5), 4.0, 103, 8.0)
    assert_rows_equal(
        process_trades(("A", 9.0, 100, 2), ("B", 1.0, 1, 15)), [first_bar]
    )
    second_bar = ("A", time_at(5), time_at(10), 3.5, 7, 1.0)
    assert_rows_equal(
        process_trades(("A", 5.0, 50, 3), ("A", 4.0, 4, 5), ("B", 1.0, 1, 20)),
        [first_bar, second_bar],
    )
    assert spark.read.format("statestore").load(run.progress).count() == 3


def test_price_change_supports_event_time_order(spark, feed, run, tmp_path):
    bars = bar_table(spark, str(tmp_path / "bars"))
    feed.publish(
        ("A", 1.0, 1, 1), ("A", 2.0, 1, 4), ("A", 9.0, 1, 2), ("B", 1.0, 1, 15)
    )
    market.start_bar_stream(
        feed.topic, bars, run, order=market.EVENT_ORDER
    ).awaitTermination()
    assert_rows_equal(bars.read().select("price_change"), [(1.0,)])


@pytest.mark.parametrize(
    "table_at, start",
    [(raw_table, market.start_raw_stream), (bar_table, market.start_bar_stream)],
)
def test_batch_replay_after_table_commit_is_idempotent(
    spark, feed, run, tmp_path, crash_after_commits, table_at, start
):
    table = table_at(spark, str(tmp_path / "table"))
    feed.publish(("A", 1.0, 1, 1), ("A", 2.0, 2, 1), ("A", 3.0, 3, 30))
    crash_after_commits(1)
    with pytest.raises(StreamingQueryException, match="power cut"):
        start(feed.topic, table, run).awaitTermination()
    last_commit = table.log.latest()
    row_count = table.read().count()

    start(feed.topic, table, run).awaitTermination()
    assert table.log.latest() == last_commit
    feed.publish(("A", 4.0, 4, 60))
    start(feed.topic, table, run).awaitTermination()
    assert table.read().count() == row_count + 1


def test_raw_table_is_independent_of_micro_batch_boundaries(
    spark, odd_capture, feed, run, tmp_path
):
    read_capture(spark, odd_capture, "trade_records").repartition(4).write.parquet(
        feed.topic.path
    )
    raw = raw_table(spark, str(tmp_path / "raw"))
    market.start_raw_stream(
        open_topic(f"{feed.topic.path}?maxFilesPerTrigger=1"), raw, run
    ).awaitTermination()
    assert raw.log.latest().number == 4
    assert_matches_sql(
        raw.read().select(RAW_COLUMNS), RAW_STORE_STREAM_SQL, odd_capture
    )


def test_market_activity_uses_refreshed_catalog(spark, feed, run, tmp_path):
    catalog = StoredCatalog(spark, str(tmp_path / "catalog"))
    view = MarketActivity(spark, str(tmp_path / "view"), catalog.read)
    for minute, venue in enumerate(["OLD", "NEW"]):
        catalog.refresh(
            spark.createDataFrame(
                [(minute, "A", "", venue, "USD", "", time_at(0))],
                SCHEMAS["symbol_updates"],
            )
        )
        feed.deliver(
            ("A", 2.0, 3, 60 * minute + 30), ("UNLISTED", 1.0, 1, 60 * minute + 70)
        )
        view.start(feed.inbox.stream(), run).awaitTermination()
    expected = [
        ("OLD", "USD", time_at(0), 1, 3, 6.0),
        ("NEW", "USD", time_at(60), 1, 3, 6.0),
        (None, None, time_at(60), 1, 1, 1.0),
    ]
    assert_rows_equal(view.read(), expected)


def test_stream_with_new_checkpoint_is_not_treated_as_replay(
    spark, feed, run, tmp_path
):
    raw = raw_table(spark, str(tmp_path / "raw"))
    for price in (1.0, 2.0):
        feed.publish(("A", price, 1, 0))
        market.start_raw_stream(
            feed.topic, raw, run.part(str(price))
        ).awaitTermination()
    assert_rows_equal(raw.read().select(RAW_COLUMNS), [("A", time_at(0), 2.0, 1)])


def test_job_skips_backlog_only_on_first_start(spark, feed, run, tmp_path):
    batch_log = BatchLog(spark, str(tmp_path / "batches"))
    paths = (str(tmp_path / "raw"), str(tmp_path / "bars"))
    run = Run(run.progress, until_done=True, counts_state=True)
    feed.publish(("BACKLOG", 1.0, 1, 500))
    market.run_market_job(
        spark, feed.topic, *paths, run, from_latest=True, watch=batch_log.record
    )
    feed.publish(("A", 1.0, 1, 0), ("B", 1.0, 1, 15))
    raw, bars = market.run_market_job(
        spark, feed.topic, *paths, run, from_latest=True, watch=batch_log.record
    )
    assert_rows_equal(raw.read().select("symbol"), [("A",), ("B",)])
    assert_rows_equal(bars.read().select("symbol"), [("A",)])
    batch_metrics_df = batch_log.batches.read().select(
        "batch_no", "input_rows", "state_rows"
    )
    assert_rows_equal(batch_metrics_df, [(1, 2, 0), (1, 2, 2), (2, 0, 1)])


def test_long_running_job_stops_when_either_stream_fails(
    spark, feed, run, tmp_path, crash_after_commits
):
    feed.publish(("A", 1.0, 1, 0))
    crash_after_commits(1)
    with pytest.raises(StreamingQueryException, match="power cut"):
        market.run_market_job(
            spark,
            feed.topic,
            str(tmp_path / "raw"),
            str(tmp_path / "bars"),
            Run(run.progress),
        )
    assert spark.streams.active == []


def test_long_running_stream_processes_new_records(spark, feed, run, tmp_path):
    raw = raw_table(spark, str(tmp_path / "raw"))
    feed.publish(("BACKLOG", 1.0, 1, 0))
    query = market.start_raw_stream(
        feed.topic, raw, Run(run.progress), from_latest=True
    )
    try:
        feed.publish(("A", 1.0, 1, 0))
        deadline = time.monotonic() + 60
        while not raw.log.latest().folders and time.monotonic() < deadline:
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_rows_equal(raw.read().select("symbol"), [("A",)])


def test_ingest_resumes_without_data_loss_or_duplicates(spark, feed, run, tmp_path):
    for message_id in (1, 2):
        message = (
            f'{{"type":"trade","data":[{{"s":"A","p":1,"v":1,"t":{message_id}}}]}}'
        )
        add_capture_file(
            tmp_path / "messages",
            "feed_messages",
            [(message_id, 1, time_at(0), message)],
        )
        market.start_ingest(
            spark, str(tmp_path / "messages"), feed.topic, run
        ).awaitTermination()
    assert_rows_equal(feed.topic.read(spark).select("sequence"), [([1, 1],), ([2, 1],)])


def test_validation_writes_exactly_once_after_failure_between_commits(
    spark, feed, run, tmp_path, crash_after_commits
):
    accepted = Table.create(spark, str(tmp_path / "accepted"), ACCEPTED_TRADES)
    quarantine = Table.create(spark, str(tmp_path / "quarantine"), QUARANTINE)
    # The second payload is corrupted on purpose.
    feed.publish(("A", 1.0, 0.5, 0), b"\xff{")
    crash_after_commits(1)
    with pytest.raises(StreamingQueryException, match="power cut"):
        start_validation(feed.topic, accepted, quarantine, run).awaitTermination()
    start_validation(feed.topic, accepted, quarantine, run).awaitTermination()
    assert_rows_equal(
        accepted.read().select(*RAW_COLUMNS, "volume_lost"),
        [("A", time_at(0), 1.0, None, True)],
    )
    assert_rows_equal(
        quarantine.read().select("topic_offset", "payload", "verdict"),
        [(1, b"\xff{", "corrupt")],
    )


VIEWS_AFTER_TWO_DELIVERIES = {
    RunningTotals: [("A", time_at(0), 15, 4, 15)],
    LiveBars: [("A", time_at(0), time_at(5), 101.375, 15, -1.0, 1)],
    PriceBoard: [("A", time_at(4), 102.0, 2, 100.5, "up", 4)],
    PriceAlerts: [
        (1, "A", time_at(4), 102.0, 100.0, "up"),
        (3, "A", time_at(3), 100.5, 102.0, "down"),
    ],
    HeavySymbols: [(time_at(0).date(), "A", 4, 4)],
    DistinctTrades: [
        ("A", time_at(2), 100.0, 1, 1),
        ("A", time_at(4), 102.0, 2, 1),
        ("A", time_at(1), 103.0, 4, 2),
        ("A", time_at(3), 100.5, 8, 2),
    ],
}


@pytest.mark.parametrize(
    "kind, commits",
    [
        *((kind, 1) for kind in VIEWS_AFTER_TWO_DELIVERIES),
        (RunningTotals, 2),
        (PriceAlerts, 2),
    ],
)
def test_live_view_applies_replayed_batch_once(
    spark, feed, run, tmp_path, crash_after_commits, kind, commits
):
    def restart():
        view = kind(spark, str(tmp_path / "view"))
        view.start(feed.inbox.stream(), run).awaitTermination()
        return view

    feed.deliver(("A", 100.0, 1, 2), ("A", 102.0, 2, 4))
    restart()
    feed.deliver(("A", 103.0, 4, 1), ("A", 100.5, 8, 3))
    crash_after_commits(commits)
    with pytest.raises(StreamingQueryException, match="power cut"):
        restart()
    assert_rows_equal(restart().read(), VIEWS_AFTER_TWO_DELIVERIES[kind])


def test_burst_session_spans_exact_one_minute_gap_across_restart(
    spark, feed, run, tmp_path
):
    view = TradingBursts(spark, str(tmp_path / "view"))
    for trades in (
        [("A", 1.0, 1, 0)],
        [("A", 3.0, 2, 60), ("A", 9.0, 4, 120.001), ("B", 1.0, 1, 130)],
    ):
        feed.deliver(*trades)
        view.start(feed.inbox.stream(), run).awaitTermination()
    assert_rows_equal(view.read(), [("A", time_at(0), time_at(60), 2, 3, 2.0)])


@pytest.mark.parametrize("commits", [1, 2])
def test_sliding_bars_recover_state_after_failure(
    spark, feed, run, tmp_path, crash_after_commits, commits
):
    view = SlidingBars(spark, str(tmp_path / "view"), length=20)
    feed.deliver(("A", 1.0, 1, 0), ("B", 1.0, 1, 20))
    view.start(feed.inbox.stream(), run).awaitTermination()
    feed.deliver(("A", 3.0, 2, 12), ("B", 1.0, 1, 25))
    crash_after_commits(commits)
    with pytest.raises(StreamingQueryException, match="power cut"):
        view.start(feed.inbox.stream(), run).awaitTermination()
    feed.deliver(("B", 1.0, 1, 45))
    view.start(feed.inbox.stream(), run).awaitTermination()

    closed_bars_df = (
        view.read()
        .where("symbol = 'A'")
        .select("window_end", "avg_price", "price_change")
    )
    expected_values = [(1.0, 0.0)] * 2 + [(2.0, 2.0)] * 2 + [(3.0, 0.0)] * 2
    assert_rows_equal(
        closed_bars_df,
        [(time_at(5 * n), *values) for n, values in enumerate(expected_values, 1)],
    )
    assert_rows_equal(view.waiting.read().select("symbol"), [("B",), ("B",)])


def test_run_metrics_are_recovered_after_failed_metrics_write(
    spark, feed, run, tmp_path, monkeypatch
):
    def fail_write(*args):
        raise OSError("connection lost")

    bars = bar_table(spark, str(tmp_path / "bars"))
    metrics = Table.create(spark, str(tmp_path / "runs"), RUN_METRICS)
    first_delivery = feed.deliver(
        ("A", 1.0, 1, 0), ("A", 1.0, 1, 16), (None, 1.0, 1, 99)
    )
    run_monitored_bars(feed.inbox, first_delivery, bars, metrics, run)
    second_delivery = feed.deliver(
        ("A", 1.0, 1, 1), ("A", 1.0, 1, 2), ("A", 1.0, 1, 5), ("B", 1.0, 1, 30)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(metrics, "write", fail_write)
        run_monitored_bars(feed.inbox, second_delivery, bars, metrics, run)
    for _ in range(2):
        run_monitored_bars(feed.inbox, second_delivery, bars, metrics, run)
    assert_rows_equal(
        metrics.read(),
        [(1, 3, 1, 0, time_at(6), 1, 1), (2, 4, 0, 2, time_at(20), 2, 1)],
    )


def test_starting_stream_leaves_session_config_unchanged(spark, feed, run, tmp_path):
    feed.publish(("A", 1.0, 1, 0))
    original_conf = spark.conf.getAll
    market.start_raw_stream(
        feed.topic, raw_table(spark, str(tmp_path / "raw")), run
    ).awaitTermination()
    assert spark.conf.getAll == original_conf


def test_stream_reads_file_with_old_modification_time(spark, feed, run, tmp_path):
    raw = raw_table(spark, str(tmp_path / "raw"))
    feed.publish(("NEW", 1.0, 1, 0))
    market.start_raw_stream(feed.topic, raw, run).awaitTermination()
    existing_files = set(Path(feed.topic.path).iterdir())
    feed.publish(("OLD", 1.0, 1, 0))
    (new_file,) = set(Path(feed.topic.path).iterdir()) - existing_files
    os.utime(new_file, (time.time() - 30 * DAY,) * 2)
    market.start_raw_stream(feed.topic, raw, run).awaitTermination()
    assert_rows_equal(raw.read().select("symbol"), [("NEW",), ("OLD",)])


def test_last_write_wins_across_stream_batch_load_and_republish(
    spark, feed, run, tmp_path
):
    raw = raw_table(spark, str(tmp_path / "raw"))

    def make_log_df(write_id: int, price: float):
        return spark.createDataFrame(
            [(write_id, "A", time_at(0), price, 1, time_at(0))], SCHEMAS["trade_log"]
        )

    def stream_and_get_price() -> float:
        market.start_raw_stream(feed.topic, raw, run).awaitTermination()
        return raw.read().where("symbol = 'A'").first().price

    def load_and_get_price(write_id: int, price: float) -> float:
        loads.load_trades(raw, make_log_df(write_id, price))
        return raw.read().where("symbol = 'A'").first().price

    feed.publish(("A", 1.0, 1, 0))
    assert [stream_and_get_price(), load_and_get_price(7, 2.0)] == [1.0, 2.0]
    feed.publish(("OTHER", 1.0, 1, 0))
    assert [
        stream_and_get_price(),
        load_and_get_price(6, 9.0),
        load_and_get_price(2**62, 2.5),
    ] == [2.0, 2.0, 2.5]
    feed.publish(("A", 3.0, 1, 0))
    assert stream_and_get_price() == 3.0
    feed.topic.publish(logged_trade_records(make_log_df(1, 4.0)))
    assert stream_and_get_price() == 4.0


def test_batch_load_overwrites_streamed_bar(spark, feed, run, tmp_path):
    bars = bar_table(spark, str(tmp_path / "bars"))
    feed.publish(("A", 1.0, 1, 0), ("B", 1.0, 1, 15))
    market.start_bar_stream(feed.topic, bars, run).awaitTermination()
    loads.load_bars(
        bars,
        spark.createDataFrame(
            [(1, "A", time_at(0), time_at(5), None, 8, None, time_at(0))],
            SCHEMAS["bar_log"],
        ),
    )
    assert_rows_equal(bars.read().select("total_volume"), [(8,)])


@pytest.mark.parametrize(
    "owner, step", [(Folder, "create"), (Table, "write")], ids=["after", "during"]
)
def test_backlog_skip_failure_does_not_drop_new_records(
    spark, feed, run, tmp_path, monkeypatch, owner, step
):
    def simulate_crash(*args):
        raise OSError("power cut")

    raw = raw_table(spark, str(tmp_path / "raw"))
    feed.publish(("BACKLOG", 1.0, 1, 0))
    with monkeypatch.context() as patch, pytest.raises(
        (OSError, StreamingQueryException), match="power cut"
    ):
        patch.setattr(owner, step, simulate_crash)
        market.start_raw_stream(feed.topic, raw, run, from_latest=True)
    feed.publish(("A", 1.0, 1, 0))
    market.start_raw_stream(feed.topic, raw, run, from_latest=True).awaitTermination()
    assert_rows_equal(raw.read().select("symbol"), [("A",)])


def test_total_volume_overflow_yields_null_without_failing_job(
    spark, feed, run, tmp_path
):
    max_int64 = 2**63 - 1
    volumes = [("A", max_int64), ("A", 1), ("B", max_int64), ("B", 1), ("B", -2)]
    feed.publish(
        *[(symbol, 1.0, volume, 0) for symbol, volume in volumes], ("C", 1.0, 1, 15)
    )
    _, bars = market.run_market_job(
        spark, feed.topic, str(tmp_path / "raw"), str(tmp_path / "bars"), run
    )
    assert_rows_equal(
        bars.read().select("symbol", "total_volume"),
        [("A", None), ("B", max_int64 - 1)],
    )


def test_retention_drops_expired_dates_but_keeps_full_trade_log(
    spark, feed, run, tmp_path
):
    paths = (str(tmp_path / "raw"), str(tmp_path / "bars"))
    log = market.open_trade_log(spark, str(tmp_path / "trades"))
    feed.publish(("A", 1.0, 1, 0), ("A", 3.0, 1, 0), ("A", 8.0, 1, 99_999 * DAY))
    raw, _ = market.run_market_job(
        spark, feed.topic, *paths, run, log_path=log.path, keep_days=2
    )
    assert_rows_equal(raw.read().select("price"), [(8.0,)])
    assert_rows_equal(
        moving_average_by_count(log.read()).select("moving_avg"),
        [(1.0,), (2.0,), (4.0,)],
    )


def test_trade_log_appends_replayed_batch_once(spark, feed, run, tmp_path, monkeypatch):
    def deliver_and_crash(*args, original_deliver=Inbox.deliver):
        original_deliver(*args)
        raise OSError("power cut")

    log = market.open_trade_log(spark, str(tmp_path / "trades"))
    feed.publish(("A", 1.0, 1, 9), (None, 1.0, 1, 0), ("A", 2.0, 1, 0))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Inbox, "deliver", deliver_and_crash)
        market.start_log_stream(feed.topic, log, run).awaitTermination()
    feed.publish(("A", 3.0, 1, 0))
    market.start_log_stream(feed.topic, log, run).awaitTermination()
    assert [row.price for row in log.read().orderBy("write_id").collect()] == [
        1.0,
        2.0,
        3.0,
    ]


@pytest.mark.parametrize("commits", [1, 2])
def test_moving_totals_keep_one_minute_window_after_failure(
    spark, feed, run, tmp_path, crash_after_commits, commits
):
    view = MovingTotals(spark, str(tmp_path / "view"))
    feed.deliver(("A", 1.0, 1, 0), ("A", 2.0, None, 5), ("B", None, None, 20))
    view.start(feed.inbox.stream(), run).awaitTermination()
    feed.deliver(
        ("A", 50.0, 50, 9), ("A", 6.0, 2, 59.999), ("A", 7.0, 4, 60), ("C", 1.0, 1, 75)
    )
    crash_after_commits(commits)
    with pytest.raises(StreamingQueryException, match="power cut"):
        view.start(feed.inbox.stream(), run).awaitTermination()
    view.start(feed.inbox.stream(), run).awaitTermination()
    expected_a = [
        ("A", time_at(0), 1.0, 1, 1),
        ("A", time_at(5), 1.5, 2, 1),
        ("A", time_at(55), 3.0, 3, 3),
        ("A", time_at(60), 5.0, 4, 7),
    ]
    assert_rows_equal(
        view.read().drop("window_end"), [*expected_a, ("B", time_at(20), None, 1, 0)]
    )


def test_failure_during_archival_causes_no_data_loss_or_duplicates(
    spark, feed, run, tmp_path, crash_after_commits
):
    view = RetainedTrades(spark, str(tmp_path / "view"), hours=1)
    feed.deliver(("A", 1.0, 1, -DAY), ("A", 2.0, 1, -3_599))
    view.start(feed.inbox.stream(), run).awaitTermination()
    feed.deliver(("A", 3.0, 1, -DAY), ("A", 4.0, 1, -3_597))
    crash_after_commits(2)
    with pytest.raises(StreamingQueryException, match="power cut"):
        view.start(feed.inbox.stream(), run).awaitTermination()
    view.start(feed.inbox.stream(), run).awaitTermination()
    assert_rows_equal(
        view.read().select("price", "tier"),
        [(3.0, "archive"), (2.0, "archive"), (4.0, "live")],
    )


def test_small_batch_dedup_lookup_uses_filter_pushdown_without_shuffle(
    spark, feed, run, tmp_path, capsys
):
    view = DistinctTrades(spark, str(tmp_path / "view"))
    for trades in (
        [("A", 1.0, 1, n) for n in range(5_000)],
        [("A", 1.0, 1, 3 * DAY)],
        [("A", 1.0, 1, 70)] * 2,
    ):
        feed.deliver(*trades)
        view.start(feed.inbox.stream(), run).awaitTermination()
    assert view.read().count() == 5_001
    candidates_df = view.possible_originals(
        view.trades.read().where(f"event_time IN ('{time_at(70)}', '{time_at(900)}')")
    )
    candidates_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        candidates_df.count() == 2
        and "GreaterThanOrEqual(event_micros" in plan
        and ") Exchange" not in plan
    )


def test_watermark_ms_reads_offset_log_and_rejects_unknown_version(
    spark, feed, run, tmp_path
):
    feed.deliver(("A", 1.0, 1, 30))
    SlidingBars(spark, str(tmp_path / "view")).start(
        feed.inbox.stream(), run
    ).awaitTermination()
    assert [run.watermark_ms(spark, batch_id) for batch_id in (0, 1)] == [
        0,
        to_epoch_ms(time_at(20)),
    ]
    Path(run.progress, "offsets", "2").write_text("v9\n{}")
    with pytest.raises(RuntimeError, match="version v9"):
        run.watermark_ms(spark, 2)
