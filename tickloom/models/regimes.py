"""Detect calm, trending and turbulent market regimes with one hidden Markov model (HMM) per market.

Spark aggregates trades into three features per market and minute: price movement and volume
relative to each symbol's baseline, and trend persistence. Each market-day is packed into one row
of at most 1,440 minutes. The models are fitted by expectation maximization: tasks compute each
day's expected counts, which are summed per market to give the next model. These sufficient
statistics fully define a model, so models stay in DataFrames for any number of markets and days.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, elapsed_seconds
from tickloom.functions.volumes import total_volume, wide_sum
from tickloom.operators.skew import lookup_join
from tickloom.operators.trades import close_series
from tickloom.session import task_count
from tickloom.sources.scratch import materialize

REGIMES = ("calm", "trending", "turbulent")
FEATURES = ("relative_move", "persistence", "relative_volume")

# Prior feature means per regime, in standard deviations of the market's own features.
# The prior initializes each fit and keeps a weight equal to _PRIOR_MINUTES observed minutes.
_PRIOR_MEANS = np.array([[-0.7, -0.4, -0.4], [0.0, 1.2, 0.0], [0.9, -0.4, 0.6]])
_PRIOR_TRANSITIONS = 0.85 * np.eye(3) + 0.05
_PRIOR_MINUTES = 30
# One row per state: transition counts, feature sums, feature sums of squares, and minute count.
_PRIOR_COUNTS = (
    _PRIOR_MINUTES
    * np.c_[_PRIOR_TRANSITIONS, _PRIOR_MEANS, _PRIOR_MEANS**2 + 0.6, np.ones(3)]
)
_MIN_VARIANCE = 0.1
_MIN_SCALE = 1e-6

_TREND_MINUTES = 15
# In the features, returns are soft-clipped to this multiple of the symbol's typical return.
_MAX_MOVE = 5.0
# Smooth each minute with this many baseline pseudo-symbols, so a single trade cannot determine the regime.
_PRIOR_SYMBOLS = 5
# Arithmetic over geometric mean size of normally distributed moves. The geometric mean is robust to outlier prices.
_ARITHMETIC_TO_GEOMETRIC_RATIO = 1.506
_DAYS_PER_BATCH = 256
_MOST_ITERATIONS = 500


def detect_market_regimes(
    trades: DataFrame, catalog: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Label each minute in which a market traded with its most likely regime, given the whole day.

    The fit converges when every market's model changes by less than ``tolerance`` per minute of its history.
    Symbols without a market in the catalog are grouped under the null market.
    """
    days = materialize(_market_days(_market_minutes(trades, catalog)), "market-days")
    scales = materialize(_feature_scales(days), "market-scales")
    expected_counts_udf = F.pandas_udf(_expected_counts, "array<double>")
    probabilities_udf = F.pandas_udf(_regime_probabilities, "array<array<double>>")

    def join_models(models: DataFrame) -> DataFrame:
        return days.join(models, "market_key").repartition(
            task_count(days.sparkSession), "market_key", "day"
        )

    count_sums = F.array(*[F.sum(F.col("share")[i]) for i in range(_PRIOR_COUNTS.size)])
    num_minutes = (
        F.sum(F.size("features")) / len(FEATURES) + len(REGIMES) * _PRIOR_MINUTES
    )
    max_delta = F.array_max(
        F.zip_with(
            "counts", "before", lambda current, previous: F.abs(current - previous)
        )
    )
    models = scales.withColumn("counts", F.array_repeat(F.lit(0.0), _PRIOR_COUNTS.size))
    for _ in range(_MOST_ITERATIONS):
        counts = join_models(models).withColumn(
            "share", expected_counts_udf("features", "scales", "counts")
        )
        counts = counts.groupBy("market_key", "scales", F.col("counts").alias("before"))
        # Materialize to truncate the lineage, so losing an executor recomputes only one iteration.
        models = materialize(
            counts.agg(count_sums.alias("counts"), num_minutes.alias("observed")),
            "market-models",
        )
        if models.where(max_delta >= tolerance * F.col("observed")).isEmpty():
            break
    else:
        raise RuntimeError(
            f"the phase models have not settled after {_MOST_ITERATIONS} iterations"
        )

    scored = join_models(models).withColumn(
        "chances", probabilities_udf("features", "scales", "counts")
    )
    minutes = scored.select(
        "market_key.market", F.inline(F.arrays_zip("minutes", "chances"))
    )
    max_prob = F.array_max("chances")
    regime = F.get(
        F.lit(list(REGIMES)), (F.array_position("chances", max_prob) - 1).cast("int")
    )
    return minutes.select(
        "market",
        "minutes.*",
        regime.alias("phase"),
        max_prob.alias("phase_probability"),
    )


def _symbol_minutes(trades: DataFrame) -> DataFrame:
    """Compute volume and log return per symbol and traded minute, scaling returns to one minute as a random walk."""
    volume = wide_sum(F.greatest("volume", F.lit(0))).alias("volume")
    closes = (
        close_series(trades, MINUTE, volume)
        .with_previous(close_before="close", start_before="window_start")
        .rows
    )
    log_return = F.log(F.col("close") / F.col("close_before"))
    elapsed_minutes = (
        elapsed_seconds(F.col("start_before"), F.col("window_start")) / MINUTE
    )
    scaled_return = log_return / F.sqrt(elapsed_minutes)
    return closes.select(
        "symbol",
        F.col("window_start").alias("minute_start"),
        scaled_return.alias("step"),
        "volume",
    )


def _market_minutes(trades: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate baseline-relative moves and volumes, and the net signed move ``push``, per market and minute."""
    minutes = materialize(_symbol_minutes(trades), "symbol-minutes")
    usual_move = (
        _ARITHMETIC_TO_GEOMETRIC_RATIO
        * F.exp(F.avg(F.log(F.abs("step"))))
        * F.avg(F.abs(F.signum("step")))
    )
    baseline = minutes.groupBy("symbol").agg(
        usual_move.alias("usual"), F.avg(F.log1p("volume")).alias("level")
    )
    baseline = baseline.join(catalog.select("symbol", "market"), "symbol", "left")
    move = _MAX_MOVE * F.tanh(F.try_divide("step", "usual") / _MAX_MOVE)
    smoothed_count = F.count(move) + _PRIOR_SYMBOLS
    # Wrap the market in a struct to make it a null-safe join key.
    groups = lookup_join(minutes, baseline, ["symbol"]).groupBy(
        F.struct("market").alias("market_key"), "minute_start"
    )
    return groups.agg(
        F.coalesce(F.avg("step"), F.lit(0.0)).alias("market_return"),
        total_volume().alias("total_volume"),
        (
            (F.coalesce(F.sum(F.abs(move)), F.lit(0.0)) + _PRIOR_SYMBOLS)
            / smoothed_count
        ).alias("relative_move"),
        F.exp(
            F.sum(F.log1p("volume") - F.col("level")) / (F.count("*") + _PRIOR_SYMBOLS)
        ).alias("relative_volume"),
        (F.coalesce(F.sum(move), F.lit(0.0)) / F.sqrt(smoothed_count)).alias("push"),
    )


def _market_days(minutes: DataFrame) -> DataFrame:
    """Return one row per market and day, with its sorted ``minutes`` and their flattened ``features``."""
    window = (
        Window.partitionBy("market_key", "day")
        .orderBy("minute_start")
        .rowsBetween(1 - _TREND_MINUTES, 0)
    )
    net_move = F.col("push")
    persistence = F.try_divide(
        F.abs(F.sum(net_move).over(window)),
        F.sqrt(F.sum(net_move * net_move).over(window)),
    )
    with_day = minutes.withColumn("day", F.col("minute_start").cast("date"))
    with_persistence = with_day.withColumn(
        "persistence", F.coalesce(persistence, F.lit(0.0))
    )
    minute = F.struct("minute_start", "market_return", "total_volume", *FEATURES).alias(
        "minute"
    )
    features = F.array(
        F.log("relative_move"), "persistence", F.log("relative_volume")
    ).alias("features")
    entries = F.sort_array(F.collect_list(F.struct(minute, features)))
    days = with_persistence.groupBy("market_key", "day")
    return days.agg(
        entries["minute"].alias("minutes"),
        F.flatten(entries["features"]).alias("features"),
    )


def _feature_scales(days: DataFrame) -> DataFrame:
    """Return one array per market of the feature means followed by their standard deviations."""
    values = days.select("market_key", F.posexplode("features").alias("place", "value"))
    features = [
        F.when(F.col("place") % len(FEATURES) == i, F.col("value"))
        for i in range(len(FEATURES))
    ]
    scales = F.array(*map(F.avg, features), *map(F.stddev_pop, features))
    return values.groupBy("market_key").agg(scales.alias("scales"))


class _DayPosterior(NamedTuple):
    """Forward-backward results for one day under its market's model."""

    features: np.ndarray
    chances: np.ndarray
    transitions: np.ndarray
    state_means: np.ndarray


def _expected_counts(
    features: pd.Series, scales: pd.Series, counts: pd.Series
) -> pd.Series:
    """Compute each day's expected sufficient statistics (the E-step), in flattened ``_PRIOR_COUNTS`` layout."""
    daily_stats = [
        np.c_[
            day.transitions,
            day.chances.T @ day.features,
            day.chances.T @ day.features**2,
            day.chances.sum(0),
        ]
        for day in _forward_backward(features, scales, counts)
    ]
    return pd.Series([stats.ravel() for stats in daily_stats])


def _regime_probabilities(
    features: pd.Series, scales: pd.Series, counts: pd.Series
) -> pd.Series:
    """Return each minute's probabilities in ``REGIMES`` order. States are mapped to regimes by their fitted means."""
    probs = []
    for day in _forward_backward(features, scales, counts):
        trending = day.state_means[:, FEATURES.index("persistence")].argmax()
        states_by_move = day.state_means[:, FEATURES.index("relative_move")].argsort()
        calm, turbulent = states_by_move[states_by_move != trending]
        probs.append(day.chances[:, [calm, trending, turbulent]].clip(0, 1).tolist())
    return pd.Series(probs)


def _forward_backward(
    features: pd.Series, scales: pd.Series, counts: pd.Series
) -> Iterator[_DayPosterior]:
    """Run the forward-backward algorithm, vectorized over batches of days."""
    n_states, n_dims = len(REGIMES), len(FEATURES)
    for offset in range(0, len(features), _DAYS_PER_BATCH):
        batch = slice(offset, offset + _DAYS_PER_BATCH)
        totals = (
            np.stack(counts.iloc[batch].to_list()).reshape(-1, *_PRIOR_COUNTS.shape)
            + _PRIOR_COUNTS
        )
        trans, sums, sq_sums, minutes = np.split(
            totals, [n_states, n_states + n_dims, n_states + 2 * n_dims], axis=2
        )
        trans = trans / trans.sum(2, keepdims=True)
        means = sums / minutes
        variances = np.maximum(sq_sums / minutes - means**2, _MIN_VARIANCE)

        days = [
            (day.reshape(-1, n_dims) - scale[:n_dims])
            / np.maximum(scale[n_dims:], _MIN_SCALE)
            for day, scale in zip(features.iloc[batch], scales.iloc[batch])
        ]
        # Pad shorter days with uniform emission likelihoods, which do not affect earlier minutes.
        emissions = np.ones((max(map(len, days)), len(days), 1, n_states))
        for i, day in enumerate(days):
            neg_log_lik = (
                (day[:, None] - means[i]) ** 2 / variances[i] + np.log(variances[i])
            ).sum(2) / 2
            emissions[: len(day), i, 0] = np.exp(
                neg_log_lik.min(1, keepdims=True) - neg_log_lik
            )

        fwd = _forward_filter(emissions, trans)
        bwd = _forward_filter(emissions[::-1], trans.swapaxes(1, 2))[::-1]
        for i, day in enumerate(days):
            day_fwd = fwd[: len(day), i, 0]
            day_bwd = bwd[1 : len(day), i, 0]
            pair_probs = day_fwd[:-1, :, None] * trans[i] * day_bwd[:, None]
            pair_probs /= pair_probs.sum((1, 2), keepdims=True)
            yield _DayPosterior(
                day, np.r_[pair_probs.sum(2), day_fwd[-1:]], pair_probs.sum(0), means[i]
            )


def _forward_filter(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return each minute's state probabilities given the observations up to and including it."""
    probs, predicted = np.empty_like(emissions), 1.0
    for minute, likelihood in enumerate(emissions):
        weights = predicted * likelihood
        probs[minute] = weights / weights.sum(2, keepdims=True)
        predicted = probs[minute] @ transitions
    return probs
