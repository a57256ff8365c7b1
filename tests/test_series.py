"""Tests comparing the operators that slice long series with sequential reference implementations."""

import random
from decimal import Decimal
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tickloom.operators import bands
from tickloom.operators.anchors import anchor_changes
from tickloom.operators.recurrence import RecurrenceStep, solve_recurrences
from tickloom.operators.series import RunningAggregate, Series
from tickloom.operators.skew import HOT_ROWS_SETTING
from tickloom.operators.swings import find_reversals

Histories = dict[str | None, list]


@pytest.fixture(
    params=[8, 300, 100_000], ids=["tiny slices", "long slices", "no slices"]
)
def series_of(request, spark, setting):
    setting(HOT_ROWS_SETTING, request.param)

    def build_series(histories: Histories, value_type: str) -> Series:
        rows = [
            (key, n, value)
            for key, values in histories.items()
            for n, value in enumerate(values)
        ]
        random.Random(0).shuffle(rows)
        return Series.of(
            spark.createDataFrame(rows, f"key string, n int, value {value_type}"),
            ["key"],
            ["n"],
        )

    return build_series


def generate_size_histories() -> Histories:
    rng = random.Random(1)
    lengths = {"busy": 700, None: 350, "quiet": 5, "once": 1}
    return {
        key: [
            rng.choice([None, -3, 0, length]) if n > 8 else None for n in range(length)
        ]
        for key, length in lengths.items()
    }


def generate_price_paths() -> Histories:
    """Generate price paths in whole-cent steps that reset path-dependent state often, rarely or never."""
    rng = random.Random(2)
    steps = {
        "calm": [-1, 0, 1],
        "lively": [-30, -9, 0, 9, 30],
        "on the threshold": [-100, 0, 100],
        "ramp": [1],
        "flat": [0],
    }
    paths = {
        key: list(accumulate(rng.choices(deltas, k=600), initial=10_000))
        for key, deltas in steps.items()
    }
    paths["stray"] = [
        cents * rng.choices([1, 10], [50, 1])[0] for cents in paths["lively"]
    ]
    paths["bouncing"] = rng.choices([100, 101], k=600)
    paths["bouncing past its anchor"] = [
        7_850,
        *rng.choices([7_800, 7_900], k=400),
        7_750,
        *[7_900, 7_800] * 99,
    ]
    paths["jumpy"] = [rng.randint(9_880, 10_120) for _ in range(600)]
    return {
        key: [Decimal(cents) / 100 for cents in path] for key, path in paths.items()
    } | {"once": [Decimal(1)]}


def test_running_aggregates_span_all_slices(series_of):
    def agg(func, values: list):
        non_null = [value for value in values if value is not None]
        return func(non_null) if non_null else None

    value = F.col("value")
    series = series_of(generate_size_histories(), "bigint").with_columns(
        day=(F.col("n") / 90).cast("int")
    )
    series = series.running(
        total=RunningAggregate(value),
        today=RunningAggregate(value, restart_on="day"),
        record=RunningAggregate(value, "max", inclusive=False),
    )
    assert_rows_equal(
        series.numbered("place").rows.select(
            "key", "place", "total", "today", "record"
        ),
        [
            (
                key,
                n + 1,
                agg(sum, values[: n + 1]),
                agg(sum, values[n // 90 * 90 : n + 1]),
                agg(max, values[:n]),
            )
            for key, values in generate_size_histories().items()
            for n in range(len(values))
        ],
    )


def test_last_value_is_forward_filled_across_all_null_slices(series_of):
    values = {0: None, 3: 9, 20: 1, 650: 5}
    series = series_of({"busy": [values.get(n) for n in range(700)]}, "bigint")
    filled_df = series.running(
        last=RunningAggregate(F.col("value"), "last")
    ).rows.select("n", "last")
    assert_rows_equal(
        filled_df,
        [(n, values[max(index for index in values if index <= n)]) for n in range(700)],
    )


def test_window_frames_span_short_and_empty_slices(series_of):
    filtered = series_of(generate_size_histories(), "bigint").where(
        ~F.col("n").between(100, 300)
    )
    windowed = filtered.framed(
        lambda window: {"frame": F.collect_list("n").over(window.rowsBetween(-7, 3))},
        7,
        3,
    )
    indices = {
        key: [n for n in range(len(values)) if not 100 <= n <= 300]
        for key, values in generate_size_histories().items()
    }
    expected = [
        (key, n, ns[max(0, i - 7) : i + 4])
        for key, ns in indices.items()
        for i, n in enumerate(ns)
    ]
    assert_rows_equal(windowed.rows.select("key", "n", "frame"), expected)


def test_recurrences_match_sequential_reference(series_of):
    result_df = solve_recurrences(
        series_of(generate_price_paths(), "decimal(9,2)"),
        {"level": RecurrenceStep(F.lit(0.999), F.col("value"))},
    )
    levels = {
        key: accumulate(map(float, path), lambda level, price: 0.999 * level + price)
        for key, path in generate_price_paths().items()
    }
    assert_rows_equal(
        result_df,
        [
            (key, n, level)
            for key, path in levels.items()
            for n, level in enumerate(path)
        ],
    )


def test_anchor_changes_match_sequential_reference(series_of):
    paths = {
        key: list(map(float, path)) for key, path in generate_price_paths().items()
    }
    expected = []
    for key, path in paths.items():
        anchor = None
        for n, price in enumerate(path):
            if anchor is None or abs(price - anchor) >= 0.01 * anchor:
                expected.append((key, n, price, anchor))
                anchor = price
    series = series_of(paths, "double").with_columns(price=F.col("value"))
    assert_rows_equal(anchor_changes(series, 0.01).drop("value"), expected)


def test_reversals_match_sequential_reference(series_of):
    expected = []
    for key, path in generate_price_paths().items():
        swing_start, extremum_funcs = 0, (max, min)
        for n, price in enumerate(path):
            for func in extremum_funcs:
                extremum_index = func(range(swing_start, n + 1), key=path.__getitem__)
                if 100 * abs(price - path[extremum_index]) >= path[extremum_index]:
                    expected.append(
                        (
                            key,
                            n,
                            price,
                            {"time": extremum_index, "price": path[extremum_index]},
                        )
                    )
                    swing_start = n
                    extremum_funcs = (min if func is max else max,)
                    break
    assert_rows_equal(
        find_reversals(
            series_of(generate_price_paths(), "decimal(38,10)"), "value", 0.01
        ),
        expected,
    )


@pytest.mark.parametrize(
    "step", ["0.00002", "-0.01"], ids=["slowly rising", "steadily falling"]
)
def test_task_input_size_is_bounded_for_long_monotonic_series(
    spark, setting, monkeypatch, step
):
    def with_size_check(func):
        def wrapper(*args):
            assert (
                max(
                    len(table)
                    for table in args
                    if isinstance(table, pa.Table | pa.RecordBatch)
                )
                < 4_500
            )
            return func(*args)

        return wrapper

    setting(HOT_ROWS_SETTING, 4_000)
    for name in ("_last_bands", "_answers", "_follow"):
        monkeypatch.setattr(bands, name, with_size_check(getattr(bands, name)))
    price_expr = (
        f"CAST(if(id < 19999, 500 + {step} * id, 900) AS decimal(38,10)) AS value"
    )
    series = Series.of(
        spark.range(20_000).selectExpr("'A' AS key", "id", price_expr), ["key"], ["id"]
    )
    assert find_reversals(series, "value", 0.01).agg(F.max("time")).first()[0] == 19_999
    changes_df = anchor_changes(
        series.with_columns(price=F.col("value").cast("double")), 0.01
    )
    assert changes_df.agg(F.max("id")).first()[0] == 19_999


def test_hot_key_with_a_third_of_rows_is_split_by_default(spark):
    df = spark.range(1_500_000).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id") % 999).otherwise(0).alias("key")
    )
    series = Series.of(df, ["key"], ["id"])
    slice_sizes_df = series.rows.groupBy(*series.partition).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 200_000
    assert slice_sizes_df.where("key <> 0").count() == 666


def test_duplicate_writes_do_not_mark_key_as_hot(spark):
    writes_df = spark.range(1_500_000).select(
        F.lit("A").alias("key"), (F.col("id") % 50).alias("n")
    )
    assert not Series.of(writes_df.distinct(), ["key"], ["n"], like=writes_df).hot
