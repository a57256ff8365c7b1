"""Extreme trade volumes must not fail a batch job. Totals that overflow int64 are null; other results stay correct."""

import pytest

from tests.made_up import time_at, record, write_captures
from tickloom.functions.times import DAY, HOUR, MINUTE
from tickloom.plans import all_queries

INT64_MAX = 2**63 - 1
SPIKE_OFFSET_SECONDS = 20 * MINUTE
# Rows are (seconds, price, volume): twenty low-volume minutes, one whose volume overflows, and an offsetting correction.
# The next day's total overflows with no correction.
TRADES = [
    *((minute * MINUTE, 10.0, 1) for minute in range(20)),
    (SPIKE_OFFSET_SECONDS, 11.0, INT64_MAX),
    (SPIKE_OFFSET_SECONDS + 1, 12.0, 5),
    (SPIKE_OFFSET_SECONDS + MINUTE, 12.0, -INT64_MAX),
    (DAY, 12.0, INT64_MAX),
    (DAY + 1, 12.0, 1),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    # The two trades in the volume spike arrive an hour late.
    rows = [
        (n, t, price, volume, t + HOUR * (t // MINUTE == 20))
        for n, (t, price, volume) in enumerate(TRADES)
    ]
    capture = write_captures(
        tmp_path_factory.mktemp("huge"),
        trade_log=[
            (n, "A", time_at(t), price, volume, time_at(arrival))
            for n, t, price, volume, arrival in rows
        ],
        trade_records=[
            (n, 0, time_at(arrival), record("A", price, volume, t))
            for n, t, price, volume, arrival in rows
        ],
        symbol_catalog=[("A", None, "M", "USD", "active")],
    )
    return (
        lambda query_name: all_queries()[query_name](spark, capture)
        .toArrow()
        .to_pylist()
    )


def test_candle_rollups_are_exact_when_subwindow_overflows(run):
    totals = {
        (row["window_seconds"], row["window_start"]): row["total_volume"]
        for row in run("candles_rollup")
    }
    assert (
        totals[MINUTE, time_at(SPIKE_OFFSET_SECONDS)],
        totals[HOUR, time_at(0)],
        totals[DAY, time_at(0)],
    ) == (None, 25, 25)


def test_fractional_volume_is_retained_when_integer_volume_overflows(run):
    (spike,) = [
        row
        for row in run("fractional_volume_bars")
        if row["window_start"] == time_at(SPIKE_OFFSET_SECONDS)
    ]
    assert (spike["whole_volume"], spike["full_volume"]) == (
        None,
        pytest.approx(2.0**63),
    )


def test_late_trades_are_counted_when_volume_overflows(run):
    min_delay_row = min(run("late_trade_audit"), key=lambda row: row["delay_seconds"])
    assert (min_delay_row["late_trades"], min_delay_row["late_volume"]) == (2, None)


def test_reconciliation_daily_totals_are_exact_despite_intermediate_overflow(run):
    daily_totals = {
        (day["bar_volume"], day["raw_volume"], day["differing_windows"])
        for day in run("raw_bar_reconciliation")
    }
    assert daily_totals == {(25, 25, 0), (None, None, 0)}


def test_compaction_daily_totals_are_exact(run):
    assert {day["total_volume"] for day in run("raw_store_compaction")} == {25, None}


def test_overflowing_minute_is_flagged_as_spike(run):
    (spike,) = run("volume_spikes")
    assert (
        spike["minute_start"],
        spike["minute_volume"],
        spike["baseline_volume"],
    ) == (time_at(SPIKE_OFFSET_SECONDS), None, 1.0)


def test_imbalance_is_computed_when_buy_volume_overflows(run):
    (spike,) = [
        row
        for row in run("order_flow_imbalance")
        if row["window_start"] == time_at(SPIKE_OFFSET_SECONDS)
    ]
    assert (spike["buy_volume"], spike["sell_volume"], spike["imbalance"]) == (
        None,
        0,
        1.0,
    )


def test_overflowing_minute_is_assigned_a_regime(run):
    (spike,) = [
        row
        for row in run("market_regimes")
        if row["minute_start"] == time_at(SPIKE_OFFSET_SECONDS)
    ]
    assert spike["total_volume"] is None and 0 < spike["phase_probability"] <= 1
