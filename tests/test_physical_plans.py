"""Check scans, shuffles and broadcasts in the queries' physical plans."""

import re

import pytest

from tickloom.operators.series import SLICE
from tickloom.plans import all_queries


@pytest.fixture
def plan_of(spark, odd_capture, capsys):
    def explain_query(name: str) -> str:
        all_queries()[name](spark, odd_capture).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_symbol_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(symbol,VELTRIX:ORBUSD\)", plan_of("raw_series")
    )


@pytest.mark.parametrize(
    "name, unread", [("available_symbols", "price"), ("topic_offset_gaps", "payload")]
)
def test_unused_columns_are_pruned(plan_of, name, unread):
    assert unread not in plan_of(name)


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("trade_records_decode", 0),
        ("bars_5s_recompute", 1),
        ("cumulative_volume", 1),
        ("latest_metrics", 1),
        ("moving_average_time", 1),
        ("trade_ema", 1),
        ("candles_rollup", 2),
    ],
)
def test_single_scan_and_expected_shuffles_without_hot_keys(plan_of, name, shuffles):
    plan = plan_of(name)
    assert (count("Scan parquet", plan), count("Exchange", plan)) == (1, shuffles)


def test_filtered_records_are_parsed_once_without_python_udfs(plan_of):
    plan = plan_of("fractional_volume_bars")
    assert (
        plan.count("from_json(") == plan.count('"timestamp": ?') == 1
        and plan.count("RLIKE(") == 2
    )
    assert "Python" not in plan


def test_small_catalog_is_broadcast(plan_of):
    plan = plan_of("catalog_enrich")
    assert (count("BroadcastHashJoin", plan), count("Exchange", plan)) == (1, 0)


def test_large_catalog_broadcasts_only_hot_symbols(plan_of, as_if_huge):
    plan = plan_of("catalog_enrich")
    assert (count("BroadcastHashJoin", plan), count("SortMergeJoin", plan)) == (1, 1)


@pytest.mark.parametrize(
    "name", ["raw_series", "trades_status_asof", "closest_partners"]
)
def test_large_inputs_avoid_single_partition_and_cross_joins(plan_of, as_if_huge, name):
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan_of(name))


def test_global_watermark_is_computed_per_slice(plan_of, as_if_huge):
    """Only the per-slice maxima (one row per slice) are processed in a single task."""
    windows = re.findall(
        r"windowspecdefinition\((.*?), specifiedwindowframe",
        plan_of("late_trade_audit"),
    )
    assert {re.sub(r"#\d+| ASC NULLS FIRST", "", window) for window in windows} == {
        f"{SLICE}, batch",
        SLICE,
    }


@pytest.mark.parametrize(
    "name",
    "trade_ema bar_macd bar_rsi smoothing_forecast trend_runs moving_average_crossovers order_flow_imbalance".split(),
)
def test_multi_step_queries_scan_input_once_with_hot_keys(
    plan_of, as_if_huge, setting, name
):
    setting("spark.sql.maxMetadataStringLength", 1_000)
    assert (
        len(re.findall(r"^Location: .*_log\.parquet", plan_of(name), re.MULTILINE)) == 1
    )


def test_hot_symbol_filter_is_pushed_down(plan_of, as_if_huge):
    assert re.search(
        r"PushedFilters: .*In\(symbol, .*VELTRIX:ORBUSD", plan_of("cumulative_volume")
    )
