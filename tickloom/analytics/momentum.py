"""Momentum indicators on the bars' average price. The functions take a ``priced_bar_series``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.bars import with_bar_changes
from tickloom.operators.recurrence import (
    RecurrenceStep,
    ema_deviation,
    solve_recurrences,
)
from tickloom.operators.series import RunningAggregate, Series


def macd(bars: Series, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """Compute the fast and slow EMAs, their difference (MACD) and the EMA of that difference (signal line).

    An EMA of an EMA is a fixed linear combination of the two single EMAs, provided that their spans
    differ. The signal line therefore needs only a third EMA of the price, computed in the same pass.
    """
    if len({fast, slow, signal}) < 3:
        raise ValueError(
            f"the three spans must differ, not {fast}, {slow} and {signal}"
        )
    alphas = {
        "fast": 2 / (fast + 1),
        "slow": 2 / (slow + 1),
        "signal": 2 / (signal + 1),
    }
    series = with_bar_changes(bars.storing_hot_rows()).with_columns(
        price=F.col("avg_price").cast("double")
    )
    change = F.col("avg_change").cast("double")
    deviations = solve_recurrences(
        series,
        {name: ema_deviation(change, alpha) for name, alpha in alphas.items()},
        ["price"],
    )

    def double_smoothed_offset(name: str) -> Column:
        """Return the signal-span EMA of the named EMA minus the signal-span EMA of the price."""
        coefficient = (
            alphas["signal"] * (1 - alphas[name]) / (alphas["signal"] - alphas[name])
        )
        return coefficient * (F.col("signal") - F.col(name))

    return deviations.select(
        "symbol",
        "window_start",
        (F.col("price") - F.col("fast")).alias("fast_ema"),
        (F.col("price") - F.col("slow")).alias("slow_ema"),
        (F.col("slow") - F.col("fast")).alias("macd"),
        (double_smoothed_offset("fast") - double_smoothed_offset("slow")).alias(
            "signal_line"
        ),
    )


def relative_strength_index(bars: Series, period: int = 14) -> DataFrame:
    """Compute the RSI, starting at the bar that completes ``period`` changes; 50 if the price has never moved.

    While the price is flat, the average gain and loss decay equally and their ratio is unchanged. Decay is therefore
    deferred until the next price move, so a long flat stretch cannot underflow them to zero.
    """
    change = F.col("avg_change").cast("double")
    bar_no = F.col("bar_no")
    series = with_bar_changes(bars.storing_hot_rows().numbered("bar_no"))
    series = series.running(
        last_move=RunningAggregate(F.when(change != 0, bar_no), "max", inclusive=False)
    )
    # No decay applies until the initial simple average is complete.
    decay_steps = F.greatest(bar_no, F.lit(period + 1)) - F.greatest(
        "last_move", F.lit(period + 1)
    )
    decay = F.when(change != 0, F.pow((period - 1) / period, decay_steps)).otherwise(
        1.0
    )
    recurrences = {
        "gain": RecurrenceStep(decay, F.greatest(change, F.lit(0.0)) / period),
        "loss": RecurrenceStep(decay, F.greatest(-change, F.lit(0.0)) / period),
    }
    averages = solve_recurrences(series, recurrences, ["bar_no"]).where(bar_no > period)
    rsi = F.coalesce(
        100 * F.try_divide("gain", F.col("gain") + F.col("loss")), F.lit(50.0)
    )
    return averages.select("symbol", "window_start", rsi.alias("rsi"))
