"""Model tests for holdout accuracy, look-ahead bias and recovery of known patterns in synthetic trades."""

import math
import random
from decimal import Decimal

import numpy as np
import pytest

from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows, run_sql
from tests.made_up import time_at, generate_dirty_tables, write_captures
from tickloom.functions.times import DAY, HOUR, MINUTE
from tickloom.plans import models
from tickloom.plans.shared_sql import (
    BAR_WINDOW,
    PRICED_TRADES,
    STORED_BARS,
    bars_sql,
    time_bucket,
)

MOVES_SQL = f"""(
    SELECT symbol, window_start AS minute_start, abs(ln(lead(close_price) OVER bars / close_price)) AS next_move,
        lead(window_start) OVER bars AS next_start
    FROM {bars_sql(PRICED_TRADES, "event_time, write_id", 60)} WINDOW bars AS ({BAR_WINDOW})
)"""


def test_direction_classifier_auc_beats_chance(spark, medium_capture):
    holdout = (
        models.direction_classifier(spark, medium_capture)
        .dropna()
        .toArrow()
        .to_pandas()
    )
    positives = holdout.went_up.sum()
    negatives = (~holdout.went_up).sum()
    auc = (
        holdout.p_up.rank()[holdout.went_up].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert len(holdout) >= 3_000 and auc >= 0.55


def test_move_bounds_have_90_percent_coverage_and_beat_constant_baseline(
    spark, medium_capture
):
    def pinball_loss(bound) -> float:
        return np.maximum(
            0.9 * (holdout.next_move - bound), 0.1 * (bound - holdout.next_move)
        ).mean()

    holdout = (
        models.volatility_forecast(spark, medium_capture).dropna().toArrow().to_pandas()
    )
    sql = f"SELECT quantile_cont(next_move, 0.9) FROM {MOVES_SQL} WHERE next_start < '{models.HOLDOUT_START}'"
    assert 0.85 <= (holdout.next_move <= holdout.move_bound).mean() <= 0.95
    assert pinball_loss(holdout.move_bound) < pinball_loss(
        run_sql(sql, medium_capture).fetchone()[0]
    )


LABEL_SQL_BY_MODEL = {
    models.direction_classifier: f"""
        SELECT symbol, window_start, lead(close_price) OVER ({BAR_WINDOW}) > close_price AS went_up
        FROM {bars_sql(PRICED_TRADES, "event_time, write_id")} QUALIFY window_start >= '{models.HOLDOUT_START}'
    """,
    models.volatility_forecast: f"""
        SELECT symbol, minute_start, next_move FROM {MOVES_SQL} WHERE minute_start >= '{models.HOLDOUT_START}'
    """,
}


@pytest.mark.parametrize("query", LABEL_SQL_BY_MODEL)
def test_every_holdout_window_is_scored_without_lookahead(
    spark, odd_capture, tmp_path, as_if_huge, query
):
    scores = query(spark, odd_capture)
    *_, label_col, prediction_col = scores.columns
    assert_matches_sql(
        scores.drop(prediction_col), LABEL_SQL_BY_MODEL[query], odd_capture
    )
    assert all(
        0 <= value < math.inf
        for (value,) in collect_rows(scores.select(prediction_col))
    )

    cutoff = time_at(2.5 * DAY)
    trades_before_cutoff = [
        trade
        for trade in generate_dirty_tables()["trade_log"]
        if trade[2] and trade[2] < cutoff
    ]
    scores_at_cutoff = query(
        spark, write_captures(tmp_path, trade_log=trades_before_cutoff)
    )
    assert_rows_equal(
        scores_at_cutoff.drop(label_col),
        [row for row in collect_rows(scores.drop(label_col)) if row[1] < cutoff],
    )


def test_clusters_are_compact_and_deterministic(spark, medium_capture, setting):
    clusters = models.symbol_clusters(spark, medium_capture)
    clusters_pdf = clusters.toArrow().to_pandas()
    features = clusters_pdf[["log_trades", "log_price", "active_hours"]]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(clusters_pdf.cluster_no).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(1) == clusters_pdf.cluster_no).mean() >= 0.95
    assert (
        squared_distances[clusters_pdf.index, clusters_pdf.cluster_no].sum()
        <= (features.to_numpy() ** 2).sum() / 2
    )

    setting("spark.sql.adaptive.enabled", False)
    assert_rows_equal(
        models.symbol_clusters(spark, medium_capture), collect_rows(clusters)
    )


def test_distinct_feature_vectors_get_separate_clusters_when_fewer_than_k(
    spark, tmp_path
):
    prices = {"A": 0.1, "TWIN": 0.1, "B": 9.0}
    trades = [
        (symbol, time_at(n * HOUR), price, 1, time_at(0))
        for symbol, price in prices.items()
        for n in range(30)
    ]
    trades += [
        ("SELDOM", time_at(0), price, 1, time_at(0))
        for price in [1.0] * 19 + [None, math.nan]
    ]
    capture = write_captures(
        tmp_path,
        trade_log=[(write_id, *trade) for write_id, trade in enumerate(trades)],
    )
    expected = [
        (symbol, math.log(30), math.log(price), 24, int(price > 1))
        for symbol, price in prices.items()
    ]
    assert_rows_equal(models.symbol_clusters(spark, capture), expected)


def test_anomaly_scores_use_per_symbol_baselines(spark, tmp_path):
    rng, bars = random.Random(4), []

    def add_bar(symbol: str, seconds: int, volume: int, price_change: float) -> None:
        values = Decimal(100), volume, Decimal(f"{price_change:.4f}")
        bars.append(
            (
                len(bars),
                symbol,
                time_at(seconds),
                time_at(seconds + 5),
                *values,
                time_at(0),
            )
        )

    for n in range(500):
        add_bar(
            "SMALL", 10 * HOUR + 5 * n, rng.randint(80, 120), rng.uniform(-0.01, 0.01)
        )
        add_bar(
            "LARGE", 3 * HOUR + 5 * n, rng.randint(80_000, 120_000), rng.uniform(-5, 5)
        )
    add_bar("SMALL", 11 * HOUR - 5, 100_000, 0.0)
    add_bar("SMALL", 11 * HOUR - 10, 100, 5.0)
    add_bar("SMALL", 3 * HOUR, 100, 0.0)
    scores = models.bar_anomaly_scores(spark, write_captures(tmp_path, bar_log=bars))
    top_anomalies = (
        scores.orderBy(scores.anomaly_score.desc())
        .limit(3)
        .select("symbol", "window_start", "main_reason")
    )
    reasons = {
        11 * HOUR - 5: "volume",
        11 * HOUR - 10: "price_change",
        3 * HOUR: "time_of_day",
    }
    assert_rows_equal(
        top_anomalies,
        [("SMALL", time_at(seconds), reason) for seconds, reason in reasons.items()],
    )


def test_every_stored_bar_gets_a_finite_score(spark, odd_capture, as_if_huge):
    scores = models.bar_anomaly_scores(spark, odd_capture).where(
        "anomaly_score BETWEEN 0 AND 1e9"
    )
    sql = f"SELECT symbol, window_start FROM {STORED_BARS}"
    assert_matches_sql(scores.select("symbol", "window_start"), sql, odd_capture)


def test_recovers_synthetic_market_regimes(spark, tmp_path):
    regime_params = {
        "calm": (0, 1e-4, 10),
        "trending": (1e-3, 3e-4, 30),
        "turbulent": (0, 6e-3, 100),
    }
    regimes = [
        regime
        for regime in ["calm", "trending", "turbulent", "calm", "turbulent"] * 4
        for _ in range(120)
    ]
    rng = random.Random(5)
    prices = dict.fromkeys("ABC", 100.0)
    trades = []
    for minute, regime in enumerate(regimes):
        drift, volatility, max_volume = regime_params[regime]
        for symbol in prices:
            prices[symbol] *= math.exp(rng.gauss(drift, volatility))
            trades.append(
                (
                    len(trades),
                    symbol,
                    time_at(minute * MINUTE),
                    prices[symbol],
                    rng.randint(1, max_volume),
                    time_at(0),
                )
            )
    catalog = [(symbol, None, "MAIN", None, None) for symbol in prices]
    predictions = models.market_regimes(
        spark, write_captures(tmp_path, trade_log=trades, symbol_catalog=catalog)
    )
    predicted_regimes = [
        row.phase for row in predictions.orderBy("minute_start").collect()
    ]
    assert np.mean(np.array(predicted_regimes) == np.array(regimes)) >= 0.95


def test_every_market_minute_is_assigned_a_regime(spark, odd_capture, as_if_huge):
    predictions = models.market_regimes(spark, odd_capture)
    predictions = predictions.where(
        "phase IS NOT NULL AND phase_probability BETWEEN 0.33 AND 1"
    )
    sql = f"""
        SELECT DISTINCT market, {time_bucket("event_time", 60)} AS minute_start
        FROM {PRICED_TRADES} LEFT JOIN symbol_catalog USING (symbol)
    """
    assert_matches_sql(predictions.select("market", "minute_start"), sql, odd_capture)


def test_market_return_reflects_sustained_drop_and_unconverged_fit_raises(
    spark, tmp_path, monkeypatch
):
    trades = [
        (
            n,
            "A",
            time_at(n * MINUTE),
            (100 + n % 2) * (1.0 if n < 40 else 0.7),
            1,
            time_at(0),
        )
        for n in range(80)
    ]
    capture = write_captures(tmp_path, trade_log=trades)
    largest_drop = (
        models.market_regimes(spark, capture).orderBy("market_return").first()
    )
    assert (largest_drop.minute_start, largest_drop.market_return) == (
        time_at(40 * MINUTE),
        pytest.approx(math.log(70 / 101)),
    )
    monkeypatch.setattr("tickloom.models.regimes._MOST_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        models.market_regimes(spark, capture)


def test_move_bound_adapts_to_single_high_volatility_symbol(spark, tmp_path):
    rng, trades = random.Random(6), []
    for symbol, volatility in {"WILD": 0.1, **dict.fromkeys("ABCDEFGHI", 5e-4)}.items():
        price = 100.0
        for minute in range(-400, 400):
            price *= math.exp(rng.gauss(0, volatility))
            trades.append(
                (
                    len(trades),
                    symbol,
                    time_at(2 * DAY + minute * MINUTE),
                    price,
                    1,
                    time_at(0),
                )
            )
    forecasts = models.volatility_forecast(
        spark, write_captures(tmp_path, trade_log=trades)
    ).where("symbol = 'WILD'")
    assert (
        0.8
        <= np.mean(
            [row.next_move <= row.move_bound for row in forecasts.dropna().collect()]
        )
        <= 0.97
    )
