"""Tests that larger inputs increase the partition count rather than partition size, without changing results."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql
from tickloom.analytics import averages, indexes
from tickloom.analytics.quality import with_outliers
from tickloom.operators import series
from tickloom.operators.series import TASK_ROWS_SETTING
from tickloom.plans import indicators, markets, quality
from tickloom.sources.captures import capture_path, read_capture
from tickloom.sources.scratch import materialize

TASK_ROWS = 1_000
SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"


def generate_skewed_trades(spark: SparkSession, count: int) -> DataFrame:
    """Generate 24 hours of synthetic trades for one hot symbol and 101 other symbols."""
    return spark.range(count).selectExpr(
        "id AS write_id",
        "if(id % 5 = 0, 'BUSY', 'S' || id % 101) AS symbol",
        "timestampadd(SECOND, pmod(hash(id), 86400), TIMESTAMP_NTZ '2024-03-06 12:00:00') AS event_time",
        "if(id % 97 = 0, 900D, 100D + pmod(hash(id, 1), 11)) AS price",
        "nullif(id % 7, 3) - 1 AS volume",
    )


def get_max_partition_rows(df: DataFrame) -> int:
    """Return the largest partition's row count. Hash every column so Spark cannot prune the window expressions."""
    partition_stats = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max(F.hash(*df.columns))
    )
    return max(partition.rows for partition in partition_stats.collect())


@pytest.fixture(scope="module")
def long_capture(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("long"))
    trades = generate_skewed_trades(spark, 20 * TASK_ROWS)
    trades.write.parquet(capture_path(folder, "trade_log"))
    catalog = trades.selectExpr(
        "symbol", "'M' || length(symbol) % 2 AS market"
    ).distinct()
    catalog.write.parquet(capture_path(folder, "symbol_catalog"))
    return folder


@pytest.fixture(scope="module")
def many_files_capture(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("many"))
    trades = generate_skewed_trades(spark, 40 * TASK_ROWS)
    trades.write.option("maxRecordsPerFile", TASK_ROWS // 4).parquet(
        capture_path(folder, "trade_log")
    )
    trades.selectExpr("symbol", "'M' AS market").distinct().write.parquet(
        capture_path(folder, "symbol_catalog")
    )
    return folder


@pytest.fixture
def small_tasks(setting) -> None:
    setting(TASK_ROWS_SETTING, TASK_ROWS)


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def screened(monkeypatch) -> list[DataFrame]:
    """Record the outlier-flagged trade DataFrames used to compute hourly closes."""
    flagged_dfs = []

    def spy_with_outliers(trades: DataFrame) -> DataFrame:
        flagged_dfs.append(with_outliers(trades))
        return flagged_dfs[-1]

    monkeypatch.setattr(indexes, "with_outliers", spy_with_outliers)
    return flagged_dfs


def test_outlier_detection_limits_partition_size_by_default(spark):
    assert (
        get_max_partition_rows(with_outliers(generate_skewed_trades(spark, 2_000_000)))
        < 750_000
    )


def test_market_betas_detects_outliers_in_small_partitions(
    spark, long_capture, small_tasks, screened
):
    assert_matches_sql(
        markets.market_betas(spark, long_capture),
        markets.MARKET_BETAS_SQL,
        long_capture,
    )
    assert get_max_partition_rows(*screened) < 2.5 * TASK_ROWS


def test_market_index_detects_outliers_in_small_partitions(
    spark, long_capture, small_tasks, screened
):
    assert_matches_sql(
        markets.market_index(spark, long_capture),
        markets.MARKET_INDEX_SQL,
        long_capture,
    )
    assert get_max_partition_rows(*screened) < 2.5 * TASK_ROWS


@pytest.mark.parametrize(
    "plans, name",
    [
        (markets, "market_index"),
        (markets, "market_betas"),
        (quality, "bad_tick_screen"),
    ],
)
def test_outlier_detection_scans_trade_log_in_small_partitions(
    spark, many_files_capture, small_tasks, monkeypatch, plans, name
):
    original_write = DataFrameWriter.parquet
    max_scan_rows = []

    def spy_write(writer: DataFrameWriter, path: str) -> None:
        max_scan_rows.append(
            get_max_partition_rows(read_capture(spark, many_files_capture, "trade_log"))
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    # The first write triggers outlier detection, whether it materializes an intermediate or the final result.
    result = materialize(getattr(plans, name)(spark, many_files_capture), "result")
    assert_matches_sql(
        result, getattr(plans, f"{name.upper()}_SQL"), many_files_capture
    )
    assert max_scan_rows[0] < 2.5 * TASK_ROWS
    assert spark.conf.get(SCAN_TASKS_SETTING, None) is None


@pytest.mark.parametrize("chosen, used", [(3, 20), (50, 50)])
def test_configured_scan_partitions_are_never_lowered_and_are_restored_on_failure(
    spark, small_tasks, setting, chosen, used
):
    setting(SCAN_TASKS_SETTING, chosen)
    with pytest.raises(RuntimeError, match="disk full"), series.small_scans(
        spark.range(40 * TASK_ROWS)
    ):
        assert spark.conf.get(SCAN_TASKS_SETTING) == str(used)
        raise RuntimeError("disk full")
    assert spark.conf.get(SCAN_TASKS_SETTING) == str(chosen)


def test_cumulative_volume_uses_small_partitions(spark, long_capture, small_tasks):
    volumes = indicators.cumulative_volume(spark, long_capture)
    assert_matches_sql(volumes, indicators.CUMULATIVE_VOLUME_SQL, long_capture)
    assert get_max_partition_rows(volumes) < 2.5 * TASK_ROWS


def test_cumulative_volume_uses_one_shuffle_and_one_sort(spark, small_tasks, plan_of):
    trades = generate_skewed_trades(spark, 20 * TASK_ROWS).where("symbol <> 'BUSY'")
    assert re.findall(
        r"- (Sort|Exchange) ", plan_of(averages.cumulative_volume(trades))
    ) == ["Sort", "Exchange"]


def test_chained_series_operations_share_one_shuffle(spark, small_tasks, plan_of):
    ema_df = averages.exponential_average(
        generate_skewed_trades(spark, 20 * TASK_ROWS).where("symbol <> 'BUSY'")
    )
    assert plan_of(ema_df).count("- Exchange ") == 1
    assert get_max_partition_rows(ema_df) < 2.5 * TASK_ROWS


@pytest.mark.parametrize(
    "plans, name",
    [
        (indicators, "cumulative_volume"),
        (indicators, "trade_ema"),
        (indicators, "daily_vwap_twap"),
        (indicators, "daily_volatility_drawdown"),
        (quality, "feed_connection_health"),
    ],
)
def test_edge_cases_match_reference_sql_with_tiny_partitions(
    spark, odd_capture, setting, plan_of, plans, name
):
    setting(TASK_ROWS_SETTING, 100)
    result = getattr(plans, name)(spark, odd_capture)
    assert "REPARTITION_BY_NUM" in plan_of(result)
    assert_matches_sql(result, getattr(plans, f"{name.upper()}_SQL"), odd_capture)
