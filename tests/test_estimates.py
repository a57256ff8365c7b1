"""Check the error bounds of approximate queries against exact counts and ranks."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.comparing import collect_rows, run_sql
from tests.made_up import add_capture_file, time_at, write_captures
from tickloom.plans import estimates
from tickloom.plans.live import heavy_symbols_approx
from tickloom.plans.shared_sql import PRICED_TRADES, TRADES, time_bucket
from tickloom.sources.captures import SCHEMAS, stream_parquet
from tickloom.streaming.activity import HeavySymbols
from tickloom.streaming.runner import Run


@pytest.fixture(scope="module", params=["odd", "crowded"])
def capture(request, odd_capture, tmp_path_factory) -> str:
    """Return the dirty capture, or three hours of trades with more distinct symbols and prices than any sketch holds."""
    if request.param == "odd":
        return odd_capture
    rng, trades = random.Random(3), []
    for write_id in range(90_000):
        symbol = rng.choices(
            ["BUSY", "", "EDGE", "LIGHT", f"S{rng.randrange(40_000)}"],
            [330, 20, 11, 4, 635],
        )[0]
        arrival = rng.uniform(-3_600, 7_200)
        trades.append(
            (
                write_id,
                symbol,
                time_at(arrival - rng.lognormvariate(0, 2) + 1),
                rng.uniform(1, 9),
                1,
                time_at(arrival),
            )
        )
    return write_captures(tmp_path_factory.mktemp("crowded"), trade_log=trades)


def assert_quantiles(
    quantiles: list,
    sorted_values: list,
    probabilities: list[float],
    relative_error: float,
) -> None:
    assert quantiles == sorted(quantiles)
    for estimate, probability in zip(quantiles, probabilities, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = relative_error * len(sorted_values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= probability * len(sorted_values)
            <= max_rank + tolerance
        )


def test_active_symbol_counts_are_within_five_percent(spark, capture):
    exact = {
        (grain, start): counts
        for grain, bucket_seconds in (("hour", 3_600), ("day", 86_400))
        for start, *counts in run_sql(
            f"SELECT {time_bucket('event_time', bucket_seconds)}, count(*), count(DISTINCT symbol) FROM {TRADES} GROUP BY 1",
            capture,
        ).fetchall()
    }
    actual = collect_rows(estimates.active_symbols_approx(spark, capture))
    assert len(actual) == len(exact)
    for grain, start, trade_count, symbol_count in actual:
        assert [trade_count, pytest.approx(symbol_count, rel=0.05)] == exact[
            grain, start
        ]


def test_price_quantile_rank_error_is_within_one_percent(spark, capture):
    sql = f"SELECT symbol, event_time::DATE, list(price ORDER BY price) FROM {PRICED_TRADES} GROUP BY ALL"
    exact = {
        (symbol, day): prices
        for symbol, day, prices in run_sql(sql, capture).fetchall()
    }
    actual = collect_rows(estimates.price_quantiles_approx(spark, capture))
    assert len(actual) == len(exact)
    for symbol, day, trade_count, *quantiles in actual:
        assert trade_count == len(exact[symbol, day])
        assert_quantiles(quantiles, exact[symbol, day], [0.05, 0.5, 0.95], 0.01)


def test_delay_quantile_rank_error_is_within_tenth_of_a_percent(spark, capture):
    sql = f"""
        SELECT {time_bucket("received_at", 3_600)}, list_sort(list(epoch_ms(received_at) - epoch_ms(event_time)))
        FROM trade_log WHERE event_time IS NOT NULL GROUP BY 1
    """
    exact = dict(run_sql(sql, capture).fetchall())
    actual = collect_rows(estimates.arrival_delay_quantiles_approx(spark, capture))
    assert len(actual) == len(exact)
    for hour, trade_count, delayed_count, *quantiles in actual:
        assert (trade_count, delayed_count) == (
            len(exact[hour]),
            sum(delay > 10_000 for delay in exact[hour]),
        )
        assert_quantiles(quantiles, exact[hour], [0.5, 0.95, 0.99], 0.001)


def test_heavy_hitters_include_all_frequent_symbols_and_exclude_rare_ones(
    spark, capture
):
    exact = Counter(
        run_sql(f"SELECT received_at::DATE, symbol FROM {TRADES}", capture).fetchall()
    )
    daily_totals = Counter(day for day, _ in exact.elements())
    actual = {
        (day, symbol): counts
        for day, symbol, *counts in collect_rows(heavy_symbols_approx(spark, capture))
    }
    assert set(actual) >= {
        key
        for key, trade_count in exact.items()
        if trade_count >= 0.01 * daily_totals[key[0]]
    }
    for key, (estimate, total) in actual.items():
        assert total == daily_totals[key[0]]
        assert exact[key] >= 0.005 * total >= abs(estimate - exact[key])


def test_sketch_stays_bounded_and_retains_heavy_hitter_that_never_tops_a_batch(
    spark, tmp_path
):
    view = HeavySymbols(spark, str(tmp_path / "view"), share=0.3, counters=4)
    for batch in range(4):
        symbols = (
            ["STEADY"] * 6
            + [f"FLASH{batch}"] * 8
            + [f"RARE{batch}.{n}" for n in range(6)]
        )
        trades = [
            (20 * batch + n, symbol, time_at(0), 1.0, 1, time_at(0))
            for n, symbol in enumerate(symbols)
        ]
        add_capture_file(tmp_path / "log", "trade_log", trades)
        trade_stream = stream_parquet(
            spark, str(tmp_path / "log"), SCHEMAS["trade_log"]
        )
        view.start(
            trade_stream, Run(str(tmp_path / "progress"), until_done=True)
        ).awaitTermination()
    assert len(view.summaries.read().first().counters) <= 4
    steady_row = view.read().where("symbol = 'STEADY'").first()
    assert (
        steady_row.day_trades == 80 and 24 - 80 / 5 <= steady_row.estimated_trades <= 24
    )
