"""Lightweight per-symbol forecasting models, fitted with aggregations to avoid collecting each symbol's history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE
from tickloom.operators.bars import with_bar_changes
from tickloom.operators.recurrence import RecurrenceStep, solve_recurrences
from tickloom.operators.series import Series
from tickloom.operators.trades import close_series

SMOOTHING_WEIGHTS = tuple(tenths / 10 for tenths in range(1, 11))

# Errors within this relative tolerance of the minimum are treated as ties.
_TIE_TOLERANCE = 1e-9


def autoregression(trades: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Fit an AR(1) model to each symbol's one-minute log returns by least squares and forecast the next close."""

    def compute_log_returns(window: WindowSpec) -> dict[str, Column]:
        closes = [F.lag("close", lag).over(window) for lag in range(3)]
        return {
            "later": F.log(closes[0] / closes[1]),
            "earlier": F.log(closes[1] / closes[2]),
        }

    pairs_df = (
        close_series(trades, MINUTE)
        .framed(compute_log_returns, before=2)
        .rows.where(F.col("earlier").isNotNull())
    )
    fits_df = pairs_df.groupBy("symbol").agg(
        F.count("*").alias("pair_count"),
        F.regr_intercept("later", "earlier").alias("intercept"),
        F.regr_slope("later", "earlier").alias("slope"),
        (F.min("earlier") < F.max("earlier")).alias("varies"),
        F.max_by("close", "window_start").alias("last_close"),
        F.max_by("later", "window_start").alias("last_return"),
    )
    forecast = F.col("last_close") * F.exp(
        F.col("intercept") + F.col("slope") * F.col("last_return")
    )
    return fits_df.where((F.col("pair_count") >= min_pairs) & F.col("varies")).select(
        "symbol", "pair_count", "intercept", "slope", forecast.alias("forecast_price")
    )


def exponential_smoothing(
    bars: Series, alphas: Sequence[float] = SMOOTHING_WEIGHTS, min_bars: int = 20
) -> DataFrame:
    """Forecast each symbol's next bar price using the smoothing factor with the lowest one-step-ahead RMSE.

    All alphas are evaluated in a single pass, and ties go to the smallest. ``naive_rmse`` is the RMSE of a baseline
    that repeats the last price.
    """
    change = F.coalesce(F.col("avg_change").cast("double"), F.lit(0.0))
    series = with_bar_changes(bars.storing_hot_rows())
    series = series.with_columns(change=change, price=F.col("avg_price").cast("double"))
    # Forecast errors follow the recurrence error[t] = change[t] + (1 - alpha) * error[t - 1].
    alpha_by_error_col = {f"error_{i}": alpha for i, alpha in enumerate(sorted(alphas))}
    steps = {
        name: RecurrenceStep(F.lit(1 - alpha), F.col("change"))
        for name, alpha in alpha_by_error_col.items()
    }

    def rmse(error_col: str) -> Column:
        return F.sqrt(
            F.try_divide(F.sum(F.col(error_col) * F.col(error_col)), F.count("*") - 1)
        )

    def evaluate_alpha(error_col: str, alpha: float) -> Column:
        level = F.max_by(
            F.col("price") - (1 - alpha) * F.col(error_col), "window_start"
        )
        return F.struct(
            F.lit(alpha).alias("alpha"),
            rmse(error_col).alias("rmse"),
            level.alias("forecast_price"),
        )

    fits = solve_recurrences(series, steps, ["price", "change"]).groupBy("symbol")
    fits = fits.agg(
        F.count("*").alias("bars"),
        rmse("change").alias("naive_rmse"),
        F.array(
            *[evaluate_alpha(name, alpha) for name, alpha in alpha_by_error_col.items()]
        ).alias("trials"),
    )
    best_trial = F.filter(
        "trials",
        lambda trial: trial["rmse"]
        <= F.array_min("trials.rmse") * (1 + _TIE_TOLERANCE),
    )[0]
    best_df = fits.where(F.col("bars") >= max(min_bars, 2)).withColumn(
        "best", best_trial
    )
    return best_df.select(
        "symbol", "bars", "best.alpha", "best.rmse", "naive_rmse", "best.forecast_price"
    )
