"""Logistic regression to predict whether a symbol's next 5-second window closes higher.

Prices exhibit bid-ask bounce and are often unchanged, so the features are the signs of recent moves,
the sign of the close relative to the window mean, and trading activity. They have no look-ahead
and are independent of the price level. All are small integers, so a single pass aggregates any
amount of history into a bounded table of counts for training.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.times import elapsed_seconds, utc_timestamp_literal
from tickloom.operators.bars import BAR_SECONDS
from tickloom.operators.trades import close_series
from tickloom.sources.scratch import materialize

_MOVES = [f"move_{lag}" for lag in range(6)]
_TRAITS = [*_MOVES, "against_mean", "log_quiet", "log_trades"]
# The base features plus a no-change indicator for each move.
_FEATURE_COUNT = len(_TRAITS) + len(_MOVES)


def window_features(trades: DataFrame) -> DataFrame:
    """Return features, the ``went_up`` label and the label's time ``next_start`` per symbol and non-empty window."""
    close = F.col("close")

    def build_features(window: WindowSpec) -> dict[str, Column]:
        closes = [F.lag(close, lag).over(window) for lag in range(len(_MOVES) + 1)]
        signs = [
            F.signum(current - previous)
            for current, previous in zip(closes, closes[1:])
        ]
        # Round first, as the mean of identical prices can have floating-point error.
        close_vs_mean = F.signum(F.rint((close / F.col("mean") - 1) * 1e9))
        gap_seconds = elapsed_seconds(
            F.lag("window_start").over(window), F.col("window_start")
        )
        features = zip(
            _TRAITS, [*signs, close_vs_mean, F.log2(gap_seconds), F.log2("trades")]
        )
        return {
            name: F.coalesce(feature.cast("int"), F.lit(0))
            for name, feature in features
        } | {
            "went_up": F.lead(close).over(window) > close,
            "next_start": F.lead("window_start").over(window),
        }

    windows = close_series(
        trades, BAR_SECONDS, F.avg("price").alias("mean"), F.count("*").alias("trades")
    )
    feature_series = windows.framed(build_features, before=len(_MOVES), after=1)
    return feature_series.rows.select(
        "symbol", "window_start", *_TRAITS, "went_up", "next_start"
    )


def train(features_df: DataFrame, until: str, model_path: str) -> None:
    """Fit the model on windows with ``next_start`` before the ISO timestamp ``until`` and save it to a new path."""
    counts_df = (
        features_df.where(F.col("next_start") < utc_timestamp_literal(until))
        .groupBy(*_TRAITS)
        .agg(
            F.avg(F.col("went_up").cast("double")).alias("label"),
            F.count("*").cast("double").alias("weight"),
        )
    )
    training_df = counts_df.select(_feature_vector(), "label", "weight").unionByName(
        _prior_rows(features_df.sparkSession)
    )
    regression = GeneralizedLinearRegression(family="binomial", weightCol="weight")
    regression.fit(materialize(training_df, "examples")).save(model_path)


def score(features_df: DataFrame, since: str, model_path: str) -> DataFrame:
    """Predict ``p_up``, the probability of a higher close, for windows at or after the ISO timestamp ``since``."""
    input_df = features_df.where(
        F.col("window_start") >= utc_timestamp_literal(since)
    ).select("*", _feature_vector())
    scored_df = GeneralizedLinearRegressionModel.load(model_path).transform(input_df)
    return scored_df.select(
        "symbol", "window_start", "went_up", F.col("prediction").alias("p_up")
    )


def _feature_vector() -> Column:
    values = F.array(*_TRAITS, *[1 - F.abs(move) for move in _MOVES])
    return array_to_vector(values.cast("array<double>")).alias("features")


def _prior_rows(spark: SparkSession) -> DataFrame:
    """Build pseudo-observations that weakly shrink the coefficients and intercept towards 0, so a fit always exists."""
    one_hot = F.array(
        *[(F.col("id") == i).cast("double") for i in range(_FEATURE_COUNT)]
    )
    prior_df = spark.range(_FEATURE_COUNT + 1, numPartitions=1).select(
        array_to_vector(one_hot).alias("features")
    )
    return prior_df.withColumns({"label": F.lit(0.5), "weight": F.lit(2.0)})
