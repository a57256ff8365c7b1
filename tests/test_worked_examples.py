"""Query tests with small synthetic inputs and hand-computed results, covering ties, boundaries and nulls."""

import json
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal as D
from itertools import accumulate
from math import exp, inf, log, nan, sqrt
from operator import mul

import pytest

from tests.comparing import assert_rows_equal, collect_rows
from tests.made_up import BUSY, time_at, to_epoch_ms, record, write_captures
from tickloom.functions.times import DAY, HOUR, MINUTE
from tickloom.plans import all_queries

TODAY = time_at(0).date()
TOMORROW = time_at(DAY).date()


def trades(*rows: tuple) -> dict:
    """Build a trade log from (symbol, seconds, price, volume[, arrival seconds]) tuples. Write IDs start at 0."""
    padded_rows = [(*row, row[1])[:5] for row in rows]
    return {
        "trade_log": [
            (i, s, time_at(t), price, volume, time_at(arrival))
            for i, (s, t, price, volume, arrival) in enumerate(padded_rows)
        ]
    }


def bars(*rows: tuple) -> dict:
    """Build a bar log from (symbol, seconds, price, volume, change) tuples. Each bar is written 15 seconds after its start."""
    decimal_rows = [
        (s, t, _to_decimal(price), volume, _to_decimal(change))
        for s, t, price, volume, change in rows
    ]
    return {
        "bar_log": [
            (i, s, time_at(t), time_at(t + 5), *values, time_at(t + 15))
            for i, (s, t, *values) in enumerate(decimal_rows)
        ]
    }


def path(*prices: float | None, start: int = 0) -> dict:
    return bars(*[("A", start + 5 * i, price, 1, 0) for i, price in enumerate(prices)])


def make_trade_records(*rows: tuple) -> dict:
    """Build topic records from tuples in the format accepted by ``trades``."""
    indexed_rows = enumerate((*row, row[1])[:5] for row in rows)
    return {
        "trade_records": [
            (i, 0, time_at(arrival), record(s, price, volume, t))
            for i, (s, t, price, volume, arrival) in indexed_rows
        ]
    }


def make_catalog(*symbols: str) -> dict:
    return {
        "symbol_catalog": [(symbol, None, "M", "USD", "active") for symbol in symbols]
    }


def make_hourly_tables(**returns: list[float]) -> dict:
    """Build a trade log and catalog from each symbol's hourly gross returns (price multipliers)."""
    closes = {
        symbol: accumulate(factors, mul, initial=64.0)
        for symbol, factors in returns.items()
    }
    rows = [
        (s, HOUR * i + t, price, 1)
        for s, prices in closes.items()
        for i, price in enumerate(prices)
        for t in range(6)
    ]
    return trades(*rows) | make_catalog(*returns)


def _to_decimal(value: float | None) -> D | None:
    return None if value is None else D(str(value))


MESSAGE = json.dumps(
    {"type": "trade", "data": [{"s": "qzla"}, {"s": "QZLA", "p": 2, "v": 0.5, "t": 7}]}
)
MESSAGES = {
    "feed_messages": [
        *[(1, 1, time_at(0), MESSAGE)] * 2,
        (2, 1, time_at(1.5), '{"type":"ping"}'),
        (3, 1, time_at(2), MESSAGE[:-1]),
        (4, 2, time_at(9), '{"type":"error"}'),
    ]
}
# Two trades share a timestamp, one arrives out of order, and one falls exactly on the next window's start.
MIXED_ROWS = (
    ("A", 1, 2.0, 1),
    ("A", 1, 4.0, None),
    ("A", 0, 9.0, 3, 2),
    ("A", 5, None, None),
    (None, 6, 1.0, 1),
)
MIXED_TRADES = trades(*MIXED_ROWS)
# The first window closes exactly at the third trade; a late trade for that window arrives a day later.
LATE_ROWS = (
    ("A", 1, 2.0, 1),
    ("A", 4.999, 4.0, 2),
    ("B", 15, 1.0, None),
    ("A", 1, 9.0, 4, DAY),
)
REVISED_BARS = bars(
    (BUSY, 0, 1, 1, 1), (BUSY, 0, 2.125, None, -0.00004), (BUSY, -DAY + 10, 7, 1, 0)
)
BOUNDARY_CROSSING_TRADES = trades(
    (BUSY, 0, 1.0, 1), (BUSY, 0.001, 2.0, 2), (BUSY, 0.001, nan, None, DAY + 0.001)
)
CATALOG_WITH_UPDATES = make_catalog("A", "B") | {
    "symbol_updates": [
        (2, "A", None, "M", "USD", "halted", time_at(10)),
        (1, "A", None, "X", "EUR", "active", time_at(10)),
        (3, "B", None, "M", "USD", "active", time_at(10)),
        (4, "B", None, None, None, None, None),
        (5, "N", None, None, None, "ACTIVE", time_at(0)),
    ]
}
UP, DOWN = [1.25, 0.8] * 6, [0.8, 1.25] * 6
MOVERS = trades(
    ("A", 0, 2.0, 1),
    ("A", 0, 3.0, 1),
    ("B", 0, 4.0, 1),
    ("B", 3_599.999, 1.0, 1),
    ("C", 5, 1.0, 1),
)

# Maps each query name to (input tables, columns to compare, expected rows).
EXAMPLES = {
    "subscribed_trades": (MESSAGES, "*", [(1, 2, "QZLA", 2.0, 0.5, 7)]),
    "feed_ingest_stream": (
        MESSAGES,
        "*",
        [(1, 1, "qzla", None, None, None), (1, 2, "QZLA", 2.0, 0.5, 7)] * 2,
    ),
    "feed_connection_health": (
        MESSAGES,
        "*",
        [
            (1, time_at(0), time_at(2), 3, 1, 1, 0, 1, 2, 1_500),
            (2, time_at(9), time_at(9), 1, 0, 0, 1, 0, 0, None),
        ],
    ),
    "trade_records_decode": (
        make_trade_records(("", 0, "1", 10.0)),
        "*",
        [(0, 0, "", None, None, to_epoch_ms(time_at(0)), time_at(0))],
    ),
    "fractional_volume_bars": (
        make_trade_records(
            ("A", 0, 1, 0.5), ("A", 1, 1, 10.0), ("A", 2, 1, -3), ("A", 5, 1, "4")
        ),
        "*",
        [("A", time_at(0), 3, 7.5, -3, 2), ("A", time_at(5), 1, None, None, 0)],
    ),
    "topic_offset_gaps": (
        {
            "trade_records": [
                (offset, partition, time_at(offset), None)
                for offset, partition in [(4, 0), (5, 0), (9, 0), (7, 1)]
            ]
        },
        "*",
        [(0, 6, 8, 3, time_at(5), time_at(9))],
    ),
    "topic_order_audit": (make_trade_records(*MIXED_ROWS), "*", [("A", 1, 0, 1, 1)]),
    "market_stream_job": (
        make_trade_records(*LATE_ROWS),
        "*",
        [
            ("A", 2, 6, time_at(4.999), 1, 7, time_at(0)),
            ("B", 1, None, time_at(15), 0, None, None),
        ],
    ),
    "topic_to_repaired_bars": (
        make_trade_records(*LATE_ROWS),
        "*",
        [
            ("A", time_at(0), time_at(5), 3, 5.0, 7, 7.0, 2),
            ("B", time_at(15), time_at(20), 1, 1.0, None, 0.0, 0),
        ],
    ),
    "bars_topic_publish": (
        trades(*LATE_ROWS),
        "*",
        [("A", time_at(0), time_at(5), 5.0, 7, 7.0)],
    ),
    "late_trade_audit": (
        trades(
            ("A", 15, 1.0, 1, 20),
            ("A", 4, 1.0, 2, 24.999),
            ("A", 4.999, 1.0, 4, 25),
            ("A", 5, 1.0, 8, 25),
        ),
        "*",
        [("A", 10, 4, 1, 4), ("A", 60, 4, 0, 0), ("A", 600, 4, 0, 0)],
    ),
    "bars_5s_recompute": (
        MIXED_TRADES,
        "*",
        [
            ("A", time_at(0), time_at(5), 5.0, 4, -5.0, 7.0, 3),
            ("A", time_at(5), time_at(10), None, None, None, None, 1),
        ],
    ),
    "bars_backfill_merge": (
        MIXED_TRADES | bars(("A", 0, 1, 1, 1), ("A", 10, 3, 1, 1)),
        "window_start avg_price outcome",
        [
            (time_at(0), 5.0, "replaced"),
            (time_at(5), None, "inserted"),
            (time_at(10), 3.0, "kept"),
        ],
    ),
    "raw_store_compaction": (
        MIXED_TRADES,
        "*",
        [("A", TODAY, 3, 1, time_at(0), time_at(5), None, 3)],
    ),
    "raw_bar_reconciliation": (
        trades(*MIXED_ROWS, MIXED_ROWS[3]),
        "*",
        [("A", TODAY, 5, 3, 1, 1, 4, 3, 1)],
    ),
    "bar_store_upsert": (
        REVISED_BARS,
        "avg_price total_volume write_id",
        [(D("2.125"), None, 1), (D(7), 1, 2)],
    ),
    "bar_revision_audit": (
        REVISED_BARS,
        "bars writes replayed_bars revised_bars largest_price_revision longest_wait_ms",
        [(1, 2, 0, 1, D("1.125"), 10_000), (1, 1, 0, 0, D(0), 10_000)],
    ),
    "available_symbols": (
        trades(*[(s, 0, None, None) for s in ("", " ", None, "a", "a")]),
        "*",
        [(" ",), ("a",)],
    ),
    "symbol_menu": (
        trades(
            *[
                (symbol, 0, 1.0, 1)
                for symbol in ("a", "QZLA", "VELTRIX", BUSY, "NORVA FX:1", "")
            ]
        ),
        "*",
        [
            *[
                ("standard", symbol, i, True)
                for i, symbol in enumerate(["NORVA FX:1", BUSY, "QZLA"], 1)
            ],
            *[
                ("fallback", symbol, i, i < 3)
                for i, symbol in enumerate([BUSY, "QZLA", "NORVA FX:1", "a"], 1)
            ],
        ],
    ),
    "raw_series": (
        BOUNDARY_CROSSING_TRADES,
        "*",
        [(time_at(0), 1, 1.0, 1), (time_at(0.001), 2, nan, None)],
    ),
    "raw_series_lookback": (
        BOUNDARY_CROSSING_TRADES,
        "*",
        [(BUSY, time_at(0.001), 1, nan, None)],
    ),
    "bar_series": (REVISED_BARS, "point_no avg_price", [(1, D(7)), (2, D("2.125"))]),
    "bar_series_lookback": (REVISED_BARS, "window_start point_no", [(time_at(0), 1)]),
    "latest_metrics": (
        REVISED_BARS,
        "*",
        [(BUSY, time_at(0), "$2.12", "-0.0000", "$-0.0000", "N/A")],
    ),
    "selection_counts": (
        BOUNDARY_CROSSING_TRADES | REVISED_BARS,
        "*",
        [(BUSY, 1, 0, 1), (BUSY, 24, 1, 1), (BUSY, 48, 2, 2)],
    ),
    "dashboard_refresh": (
        BOUNDARY_CROSSING_TRADES | REVISED_BARS,
        "*",
        [
            (
                BUSY,
                2,
                2,
                time_at(0),
                time_at(0.001),
                nan,
                time_at(0),
                D("2.125"),
                D("-0.00004"),
                None,
            )
        ],
    ),
    "chart_downsample": (
        trades(
            *[
                ("A", t, price, 1)
                for t, price in [
                    (0, 2.0),
                    (1, 5.0),
                    (2, 5.0),
                    (3, 2.0),
                    (4, inf),
                    (900, 1.0),
                ]
            ]
        ),
        "event_time is_first is_last is_low is_high",
        [
            (time_at(0), True, False, True, False),
            (time_at(1), False, False, False, True),
            (time_at(3), False, True, False, False),
            (time_at(900), True, True, True, True),
        ],
    ),
    "candles_rollup": (
        trades(
            ("A", 0, 2.0, 1), ("A", 0, 1.0, 2), ("A", 60, 9.0, None), ("A", 61, 0.0, 5)
        ),
        "window_seconds open_price high_price low_price close_price avg_price total_volume trades",
        [
            (60, 2.0, 2.0, 1.0, 1.0, 1.5, 3, 2),
            (60, 9.0, 9.0, 9.0, 9.0, 9.0, None, 1),
            *[
                (window_seconds, 2.0, 9.0, 1.0, 9.0, 4.0, 3, 3)
                for window_seconds in (HOUR, DAY)
            ],
        ],
    ),
    "bars_gap_fill": (
        bars(
            ("A", 0, 1, 4, 0),
            ("A", 5, None, 9, 0),
            ("A", 10, 2, 4, 0),
            ("A", 99 * 5, 3, 4, 0),
        ),
        "avg_price total_volume age_seconds",
        [
            (D(1), 4, 0),
            (D(1), 0, 5),
            (D(2), 4, 0),
            *[(D(2), 0, age) for age in range(5, 65, 5)],
            (D(3), 4, 0),
        ],
    ),
    "bad_tick_screen": (
        trades(
            *[
                ("A", t, price, 1)
                for t, price in enumerate([4.0, 8.0, 8.5, None, 4.0, nan, 0.0, 2.0])
            ]
        ),
        "write_id reason local_median",
        [
            (2, "outlier", 4.0),
            (3, "missing", None),
            (5, "not_finite", None),
            (6, "not_positive", None),
        ],
    ),
    "catalog_enrich": (
        trades(("A", 0, 1.0, 1), ("a", 0, 1.0, 1), (None, 0, 1.0, 1))
        | make_catalog("A"),
        "symbol is_listed market",
        [("A", True, "M"), ("a", False, None), (None, False, None)],
    ),
    "catalog_refresh_merge": (
        CATALOG_WITH_UPDATES,
        "symbol market status outcome",
        [
            ("A", "M", "halted", "updated"),
            ("B", "M", "active", "unchanged"),
            ("N", None, "ACTIVE", "inserted"),
        ],
    ),
    "listing_history": (
        CATALOG_WITH_UPDATES,
        "symbol valid_from valid_to update_id",
        [
            ("A", None, time_at(10), None),
            ("A", time_at(10), None, 2),
            ("B", None, None, None),
            ("N", time_at(0), None, 5),
        ],
    ),
    "trades_status_asof": (
        CATALOG_WITH_UPDATES
        | trades(
            ("A", 9.999, 1.0, 1), ("A", 10, 1.0, 1), ("N", -1, 1.0, 1), ("N", 0, 1.0, 1)
        ),
        "write_id update_id status is_active",
        [
            (0, None, "active", True),
            (1, 2, "halted", False),
            (2, None, None, False),
            (3, 5, "ACTIVE", True),
        ],
    ),
    "catalog_coverage": (
        trades(("A", 0, 1.0, 1), ("B", -0.001, 1.0, 1), ("U", DAY, 1.0, 1))
        | make_catalog("A", "B", "C"),
        "symbol trades coverage",
        [
            ("A", 1, "live"),
            ("B", 1, "stale"),
            ("C", 0, "never_traded"),
            ("U", 1, "unlisted"),
        ],
    ),
    "market_breadth": (
        MOVERS | make_catalog("A", "B"),
        "*",
        [("M", time_at(0), 1, 1, 0, -0.125), (None, time_at(0), 0, 0, 1, 0.0)],
    ),
    "top_movers": (
        MOVERS,
        "board place symbol",
        [
            ("gainers", 1, "A"),
            ("losers", 1, "B"),
            ("active", 1, "A"),
            ("active", 2, "B"),
            ("active", 3, "C"),
        ],
    ),
    "volume_spikes": (
        trades(
            *[(symbol, MINUTE * i, 1.0, 2) for symbol in "ABC" for i in range(-5, 0)],
            ("A", 55 * MINUTE, 1.0, 11),
            ("B", 55 * MINUTE, 1.0, 10),
            ("C", 56 * MINUTE, 1.0, 99),
        ),
        "*",
        [("A", time_at(55 * MINUTE), 11, 5, 2.0)],
    ),
    "order_flow_imbalance": (
        trades(
            ("A", 0, 5.0, 1),
            ("A", 0, 6.0, 2),
            ("A", 1, 6.0, 4),
            ("A", 2, 5.0, 2),
            ("A", 60, 5.0, -1),
        ),
        "*",
        [("A", time_at(0), 6, 2, 1, 0.5), ("A", time_at(60), 0, 0, 0, None)],
    ),
    "market_index": (
        trades(
            *[("A", t, 1.0 if t < HOUR else 3.0, 1) for t in range(HOUR - 6, HOUR + 6)],
            *[
                ("B", t, 1.0 if t < HOUR + 5 else 10.0, 1)
                for t in range(HOUR - 6, HOUR + 6)
            ],
        )
        | make_catalog("A", "B"),
        "*",
        [("M", time_at(HOUR), 2, 1, 1.0, 200.0)],
    ),
    "market_betas": (
        make_hourly_tables(A=[1.0] * 11 + [3.0], B=[1.0] * 11 + [1.5]),
        "*",
        [("A", "M", 12, 4.0, 1.0), ("B", "M", 12, 0.25, 1.0)],
    ),
    "closest_partners": (
        make_hourly_tables(A=UP, B=DOWN, C=DOWN, FLAT=[1.0] * 12, SHORT=UP[:11]),
        "symbol place partner correlation",
        [
            *[("A", 1, "B", -1.0), ("A", 2, "C", -1.0)],
            *[("B", 1, "C", 1.0), ("B", 2, "A", -1.0)],
            *[("C", 1, "B", 1.0), ("C", 2, "A", -1.0)],
        ],
    ),
    "comovement_groups": (
        make_hourly_tables(
            A=UP, B=DOWN, C=DOWN, RISE=[2.0] * 12, RISE2=[2.0] * 12, SHORT=UP[:11]
        ),
        "*",
        [
            ("B", "B", 2),
            ("C", "B", 2),
            *[(symbol, symbol, 1) for symbol in ("A", "RISE", "RISE2", "SHORT")],
        ],
    ),
    "moving_average_trades": (
        trades(
            ("A", 0, None, 1),
            ("A", 0, nan, 1),
            *[("A", DAY * i, 3.0, 1) for i in range(20)],
        ),
        "write_id moving_avg prices_used",
        [(0, None, 0), *[(i, nan, i) for i in range(1, 21)], (21, 3.0, 20)],
    ),
    "moving_average_time": (
        trades(
            ("A", -100, 1.0, None),
            ("A", 200, 2.0, 1),
            ("A", 200, 6.0, 2),
            ("A", 200.001, None, 4),
        ),
        "write_id trades moving_avg moving_volume",
        [(0, 1, 1.0, None), (1, 3, 3.0, 3), (2, 3, 3.0, 3), (3, 3, 4.0, 7)],
    ),
    "cumulative_volume": (
        trades(
            ("A", DAY, 1.0, None),
            ("A", DAY, 1.0, -2),
            ("A", 0, 1.0, None),
            ("A", 1, 1.0, 5),
        ),
        "write_id trade_no cumulative_volume day_volume",
        [(2, 1, None, None), (3, 2, 5, 5), (0, 3, 5, None), (1, 4, 3, -2)],
    ),
    "trade_ema": (
        trades(
            ("A", 0, 21.0, 1), ("A", 0, 42.0, 1), ("A", 1, -1.0, 1), ("A", DAY, 2.0, 1)
        ),
        "write_id ema",
        [(0, 21.0), (1, 23.0), (3, 21.0)],
    ),
    "daily_vwap_twap": (
        trades(
            ("A", 0, 9.0, 1),
            ("A", 0, 1.0, 3),
            ("A", 3, 5.0, 0),
            ("A", 4, 7.0, -1),
            ("A", DAY, 1.0, None),
        ),
        "*",
        [("A", TODAY, 4, 3.0, 2.0), ("A", TOMORROW, 1, None, None)],
    ),
    "daily_volatility_drawdown": (
        trades(
            ("A", 0, 8.0, 1),
            ("A", 59, 4.0, 1),
            ("A", 60, 2.0, 1),
            ("A", 600, 4.0, 1),
            ("A", DAY, 1.0, 1),
        ),
        "*",
        [("A", TODAY, 2, sqrt(2) * log(2), 0.75), ("A", TOMORROW, 0, None, 0.0)],
    ),
    "window_trend": (
        path(0, 4, None, 3, 3),
        "previous_start change_pct direction",
        [
            (None, None, None),
            (time_at(0), None, "up"),
            (time_at(5), -25.0, "down"),
            (time_at(15), 0.0, "flat"),
        ],
    ),
    "trend_runs": (
        path(1, 2, None, 3, 4, 3, 2, 1, 1, 2, 3),
        "*",
        [
            ("A", time_at(0), time_at(20), "up", 3, D(1), D(4)),
            ("A", time_at(20), time_at(35), "down", 3, D(4), D(1)),
        ],
    ),
    "trend_swings": (
        path(101.005, 100, 100, 101, 200, 0, 200, 198.01, 198, 199.97),
        "*",
        [
            ("A", time_at(5), D(100), "trough", time_at(15)),
            ("A", time_at(20), D(200), "peak", time_at(40)),
        ],
    ),
    "moving_average_crossovers": (
        path(*[10] * 19, 9, 11, 15),
        "*",
        [("A", time_at(105), "up", 11.0, 10.25)],
    ),
    "volatility_bands": (
        path(*[10] * 20, 30),
        "middle_band upper_band lower_band breakout",
        [
            (10.0, 10.0, 10.0, "inside"),
            (11.0, 11 + 2 * sqrt(19), 11 - 2 * sqrt(19), "above"),
        ],
    ),
    "bar_macd": (
        path(1, None, 352),
        "*",
        [
            ("A", time_at(0), 1.0, 1.0, 0.0, 0.0),
            ("A", time_at(10), 55.0, 27.0, 28.0, 5.6),
        ],
    ),
    "bar_rsi": (
        path(*[20] * 15, 34, 21, 21),
        "window_start rsi",
        [
            (time_at(70), 50.0),
            (time_at(75), 100.0),
            (time_at(80), 50.0),
            (time_at(85), 50.0),
        ],
    ),
    "return_autoregression": (
        trades(
            *[
                (s, MINUTE * i, exp(i % 2), 1)
                for s, num_closes in (("A", 32), ("SHORT", 31))
                for i in range(num_closes)
            ]
        ),
        "*",
        [("A", 30, 0.0, -1.0, 1.0)],
    ),
    "smoothing_forecast": (
        bars(
            *[
                (symbol, 5 * i, price, 1, 0)
                for i in range(20)
                for symbol, price in (("RAMP", 2 * i), ("FLAT", 5))
            ]
        ),
        "*",
        [("RAMP", 20, 1.0, 2.0, 2.0, 38.0), ("FLAT", 20, 0.1, 0.0, 0.0, 5.0)],
    ),
    "strategy_backtest": (
        path(*[8] * 19, 9, 18, 1, 1, 36, start=-DAY - 21 * 5),
        "*",
        [("A", 2, 20, log(2), 2, -log(18), log(2))],
    ),
}


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    """Yield a result future for each selected example. Queries run concurrently because small jobs spend most of their time waiting."""

    def run_query(name: str, capture: str) -> list[tuple]:
        return collect_rows(
            all_queries()[name](spark, capture).select(*EXAMPLES[name][1].split())
        )

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "answers" in item.fixturenames
    ]
    captures = {
        name: write_captures(tmp_path_factory.mktemp(name), **EXAMPLES[name][0])
        for name in query_names
    }
    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(run_query, name, capture)
        for name, capture in captures.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(answers, name):
    assert_rows_equal(answers[name].result(), EXAMPLES[name][2])


def test_rsi_stays_constant_over_long_flat_period(spark, tmp_path):
    capture = write_captures(tmp_path, **path(1, *[2] * 12_000))
    assert_rows_equal(
        all_queries()["bar_rsi"](spark, capture).select("rsi").distinct(), [(100.0,)]
    )


def test_vwap_and_twap_stay_within_daily_price_range_despite_rounding(spark, tmp_path):
    capture = write_captures(
        tmp_path, **trades(*[("A", i / 7, 0.1, 3) for i in range(100)])
    )
    assert collect_rows(
        all_queries()["daily_vwap_twap"](spark, capture).select("vwap", "twap")
    ) == [(0.1, 0.1)]
