"""End-to-end CLI tests, from feed ingestion to a published dashboard."""

import pytest

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.made_up import add_capture_file, time_at, to_epoch_ms
from tickloom.cli import main
from tickloom.jobs.dashboard import Dashboard
from tickloom.operators.records import decode_bars
from tickloom.plans.dashboard import AVAILABLE_SYMBOLS_SQL, DASHBOARD_REFRESH_SQL
from tickloom.sources.table import Table
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.live import PriceBoard

TRADES = [
    (1, "A", time_at(0), 1.0, 2, time_at(0)),
    (2, "A", time_at(1), 3.0, 4, time_at(1)),
    (3, "B", time_at(99), 1.0, 1, time_at(99)),
]


@pytest.fixture
def tickloom(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to the test's temporary directory."""
    timezone_conf = (
        f"spark.sql.session.timeZone={spark.conf.get('spark.sql.session.timeZone')}"
    )
    return lambda command: main(
        ["--conf", timezone_conf, *command.replace("~", str(tmp_path)).split()]
    )


def test_feed_to_dashboard_end_to_end(spark, tickloom, tmp_path):
    items = ",".join(
        f'{{"s":"{symbol}","p":{price},"v":{volume},"t":{to_epoch_ms(event_time)}}}'
        for _, symbol, event_time, price, volume, _ in TRADES
    )
    add_capture_file(
        tmp_path / "messages",
        "feed_messages",
        [(1, 1, time_at(0), f'{{"type":"trade","data":[{items}]}}')],
    )
    tickloom("setup --raw ~/raw --bars ~/bars --double-prices")
    tickloom(
        "ingest --messages ~/messages --topic ~/topic --progress ~/progress/ingest --until-done"
    )
    tickloom(
        "stream --topic ~/topic --raw ~/raw --bars ~/bars --progress ~/progress --until-done --from-earliest "
        "--batch-log ~/batches"
    )
    tickloom("compact --table ~/raw")
    tickloom(
        "dashboard --raw ~/raw --bars ~/bars --target ~/dashboard --symbol A --hours 1 --now 2024-03-06T00:30"
    )
    overview = Dashboard(spark, str(tmp_path / "dashboard")).read()["overview"]
    assert_rows_equal(
        overview,
        [
            (
                "A",
                2,
                1,
                time_at(0),
                time_at(1),
                3.0,
                time_at(0),
                2.0,
                2.0,
                6,
                "$2.00",
                "2.0000",
                "$2.0000",
                "6",
            )
        ],
    )
    tickloom("menu --raw ~/raw --target ~/menu --defaults GONE B")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "menu")), [("B", 1, True), ("A", 2, False)]
    )
    assert Table(spark, str(tmp_path / "batches")).read().count() == 3


def test_dashboard_from_loaded_tables_matches_sql_over_logs(
    spark, tickloom, tmp_path, odd_capture
):
    tickloom("setup --raw ~/unused --bars ~/bars")
    tickloom(f"load-trades --log {odd_capture}/trade_log.parquet --raw ~/raw")
    tickloom(f"load-bars --log {odd_capture}/bar_log.parquet --bars ~/bars")
    tickloom("dashboard --raw ~/raw --bars ~/bars --target ~/dashboard")
    overview = Dashboard(spark, str(tmp_path / "dashboard")).read()["overview"]
    assert_matches_sql(
        overview.select(overview.colRegex("`(?!.*_text).*`")),
        DASHBOARD_REFRESH_SQL,
        odd_capture,
    )


def test_republished_log_feeds_downstream_streams(spark, tickloom, tmp_path):
    add_capture_file(tmp_path / "log", "trade_log", TRADES)
    tickloom("republish --log ~/log --topic ~/topic")
    tickloom(
        "validate --topic ~/topic --accepted ~/accepted --quarantine ~/bad --progress ~/validate --until-done"
    )
    tickloom(
        "publish-bars --topic ~/topic --target ~/bar-topic --progress ~/publish --until-done"
    )
    assert Table(spark, str(tmp_path / "accepted")).read().count() == 3
    assert_rows_equal(
        decode_bars(FolderTopic(str(tmp_path / "bar-topic")).read(spark)),
        [("A", time_at(0), time_at(5), 2.0, 6, 2.0)],
    )


def test_views_monitoring_and_backfill_on_delivery_partitioned_log(
    spark, tickloom, tmp_path
):
    add_capture_file(tmp_path / "log" / "delivery_no=1", "trade_log", TRADES)
    add_capture_file(
        tmp_path / "updates",
        "symbol_updates",
        [(1, "A", "A Ltd", "MAIN", "USD", "active", time_at(0))],
    )
    tickloom("catalog --updates ~/updates --target ~/catalog")
    tickloom(
        "market-activity --log ~/log --catalog ~/catalog --target ~/activity --progress ~/p1 --until-done"
    )
    tickloom("live prices --log ~/log --target ~/prices --progress ~/p2 --until-done")
    tickloom("monitor 1 --log ~/log --bars ~/bars --metrics ~/metrics --progress ~/p3")
    tickloom("backfill --log ~/log --bars ~/bars")
    assert_rows_equal(
        Table(spark, str(tmp_path / "activity")).read(),
        [("MAIN", "USD", time_at(0), 2, 6, 14.0)],
    )
    assert_rows_equal(
        PriceBoard(spark, str(tmp_path / "prices")).read().select("symbol", "price"),
        [("A", 3.0), ("B", 1.0)],
    )
    assert_rows_equal(
        Table(spark, str(tmp_path / "metrics")).read(),
        [(1, 3, 0, 0, time_at(89), 1, 1)],
    )
    assert Table(spark, str(tmp_path / "bars")).read().count() == 2


def test_stream_outputs_feed_live_views_and_table_queries(spark, tickloom, tmp_path):
    add_capture_file(tmp_path / "given", "trade_log", TRADES)
    tickloom("republish --log ~/given --topic ~/topic")
    tickloom(
        "stream --topic ~/topic --raw ~/raw --bars ~/bars --log ~/log --progress ~/p --until-done --from-earliest"
    )
    tickloom(
        "live sliding-bars --log ~/log --target ~/sliding --progress ~/p2 --until-done"
    )
    tickloom("analytics --topic ~/topic --target ~/moving --progress ~/p3 --until-done")
    tickloom(
        "live-dashboard --raw ~/raw --bars ~/bars --target ~/dashboard --seconds 1 --times 2"
    )
    tickloom("series --raw ~/raw --bars ~/bars --symbol A --target ~/series")
    sliding_bars = Table(spark, str(tmp_path / "sliding" / "bars")).read()
    assert_rows_equal(
        sliding_bars.select("symbol", "avg_price", "total_volume"), [("A", 2.0, 6)] * 12
    )
    assert_rows_equal(
        Table(spark, str(tmp_path / "moving" / "windows")).read(),
        [("A", time_at(0), time_at(5), 2.0, 2, 6)],
    )
    points = spark.read.parquet(str(tmp_path / "series")).select(
        "series", "point_no", "volume"
    )
    assert_rows_equal(points, [("raw", 1, 2), ("raw", 2, 4), ("bar", 1, 6)])
    with pytest.raises(ValueError, match="1 to 30"):
        tickloom(
            "live-dashboard --raw ~/raw --bars ~/bars --target ~/dashboard --seconds 31"
        )


def test_saved_model_scores_in_separate_job(spark, tickloom, tmp_path, odd_capture):
    common_args = f"--log {odd_capture}/trade_log.parquet --model ~/model"
    tickloom(f"train volatility {common_args} --until 2024-03-08")
    tickloom(f"score volatility {common_args} --since 2024-03-08 --target ~/bounds")
    assert (
        not spark.read.parquet(str(tmp_path / "bounds"))
        .where("move_bound > 0")
        .isEmpty()
    )


def test_query_writes_to_output_path(spark, tickloom, tmp_path, odd_capture):
    tickloom(f"query available_symbols --data {odd_capture} --output ~/symbols")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "symbols")),
        AVAILABLE_SYMBOLS_SQL,
        odd_capture,
    )


def test_dashboard_raises_on_missing_table(tickloom):
    with pytest.raises(FileNotFoundError):
        tickloom("dashboard --raw ~/mistyped --bars ~/bars --target ~/dashboard")
