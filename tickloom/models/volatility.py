"""Predict an upper bound on a symbol's next minute-to-minute move, with 90% coverage by default.

Volatility clusters, so the bound is a multiple of the symbol's recent moves, shrunk towards the
typical move across all symbols. The multiplier is calibrated to the target coverage on the training
minutes. Right after an outlier price, the bound is widened to allow for the reversion.
"""

import math

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, utc_timestamp_literal
from tickloom.operators.trades import close_series

_RECENT_MINUTES = 30
# Shrinkage towards the typical move: its weight in pseudo-observations, and its additional weight in log space.
_PRIOR_MINUTES = 3
_PRIOR_SHARE = 0.3
# Before averaging, moves are clamped to this multiple of the training median or, if greater, of the symbol's
# recent median. A jump that exceeds the clamp by the same factor again is treated as an outlier price.
_LARGE_FACTOR = 12
# The quantile histogram spans e ** -20 to e ** 20, in log-spaced buckets one percent wide.
_STEPS_PER_E = 100
_LAST_STEP = 20 * _STEPS_PER_E


def minute_features(trades: DataFrame) -> DataFrame:
    """Return point-in-time features per symbol and minute close, with the ``next_move`` label and its ``next_start``."""

    def build_features(window: WindowSpec) -> dict[str, Column]:
        moves = {
            lag: F.abs(F.log(F.col("close") / F.lag("close", lag).over(window)))
            for lag in (1, 2)
        }
        trailing_window = window.rowsBetween(1 - _RECENT_MINUTES, 0)
        return {
            "recent_moves": F.sort_array(
                F.collect_list(moves[1]).over(trailing_window)
            ),
            "jump": F.least(moves[1], moves[2]),
            "next_move": F.abs(F.log(F.lead("close").over(window) / F.col("close"))),
            "next_start": F.lead("window_start").over(window),
        }

    minutes = (
        close_series(trades, MINUTE)
        .framed(build_features, before=_RECENT_MINUTES, after=1)
        .rows
    )
    start = F.col("window_start").alias("minute_start")
    return minutes.select(
        "symbol", start, "recent_moves", "jump", "next_move", "next_start"
    )


def train(
    minutes: DataFrame, until: str, model_path: str, coverage: float = 0.9
) -> None:
    """Fit the model to the minutes whose next close precedes the ISO time ``until``, and save it to a new path."""
    train_df = minutes.where(F.col("next_start") < utc_timestamp_literal(until))
    usual_move = _approx_quantile(
        train_df.where(F.col("next_move") > 0), F.col("next_move"), 0.5
    )
    multiplier = _approx_quantile(
        train_df, F.col("next_move") / _scale(usual_move), coverage
    )
    model = {"usual_move": F.lit(usual_move), "multiple": F.lit(multiplier)}
    minutes.sparkSession.range(1, numPartitions=1).withColumns(model).drop(
        "id"
    ).write.parquet(model_path)


def score(minutes: DataFrame, since: str, model_path: str) -> DataFrame:
    """Predict ``move_bound`` with the saved model for minutes at or after the ISO time ``since``."""
    model = minutes.sparkSession.read.parquet(model_path).first()
    reversion = F.when(
        F.col("jump") > _LARGE_FACTOR * _clamp_bound(model["usual_move"]), F.col("jump")
    ).otherwise(0.0)
    bound = model["multiple"] * _scale(model["usual_move"]) + reversion
    scoring_df = minutes.where(F.col("minute_start") >= utc_timestamp_literal(since))
    return scoring_df.select(
        "symbol", "minute_start", "next_move", bound.alias("move_bound")
    )


def _clamp_bound(usual_move: float) -> Column:
    """Return the cap on moves. Prior minutes count as small moves, so a few outliers can't set a new symbol's median."""
    median = F.get(
        "recent_moves", F.shiftright(F.size("recent_moves") - 1 - _PRIOR_MINUTES, 1)
    )
    return _LARGE_FACTOR * F.greatest(median, F.lit(usual_move))


def _scale(usual_move: float) -> Column:
    clamp = _clamp_bound(usual_move)
    total = F.aggregate(
        "recent_moves", F.lit(0.0), lambda acc, move: acc + F.least(move, clamp)
    )
    mean_move = (total + _PRIOR_MINUTES * usual_move) / (
        F.size("recent_moves") + _PRIOR_MINUTES
    )
    # Shrinkage decays for symbols far more volatile than the rest, which the global prior does not represent.
    return mean_move * F.pow(
        usual_move / mean_move,
        _PRIOR_SHARE * F.exp(-mean_move / (_LARGE_FACTOR * usual_move)),
    )


def _approx_quantile(rows: DataFrame, value: Column, level: float) -> float:
    """Return the upper edge of the bucket holding the ``level`` quantile of non-negative values, or 1 if empty."""
    bucket = F.least(
        F.greatest(F.ceil(_STEPS_PER_E * F.log(value)), F.lit(-_LAST_STEP)),
        F.lit(_LAST_STEP),
    )
    histogram = sorted(rows.groupBy(bucket).count().collect())
    remaining = level * sum(count for _, count in histogram)
    for bucket_id, count in histogram:
        remaining -= count
        if remaining <= 0:
            return math.exp(bucket_id / _STEPS_PER_E)
    return 1.0
