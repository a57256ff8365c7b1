"""Per-symbol backtests of trend-following strategies, with in-sample selection and out-of-sample evaluation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.times import utc_timestamp_literal
from tickloom.operators.series import RunningAggregate, Series

# Training returns within this tolerance of the maximum are treated as ties.
_TIE_TOLERANCE = 1e-9


def crossover_backtest(
    bars: Series,
    test_start: str,
    fast_periods: Sequence[int] = (2, 5, 10),
    slow_periods: Sequence[int] = (20, 50),
    min_train_steps: int = 20,
) -> DataFrame:
    """Select each symbol's best moving average crossover strategy and compare it with buy-and-hold out of sample.

    Bars before the ISO timestamp ``test_start`` form the training set; the rest form the test set. A strategy is long
    from one bar to the next while its fast moving average exceeds its slow one, compared exactly, and earns the log
    return. Ties are broken by the shortest slow period, then the shortest fast period. Symbols with fewer than
    ``min_train_steps`` training returns are dropped. All strategies are evaluated in a single pass, with every moving
    average derived from differences of one running sum.
    """
    param_grid = [
        (fast, slow) for slow in sorted(slow_periods) for fast in sorted(fast_periods)
    ]

    def build_signals_and_returns(window: WindowSpec) -> dict[str, Column]:
        def scale_trailing_sum(period: int, factor: int) -> Column:
            trailing_sum = F.lag("total").over(window) - F.coalesce(
                F.lag("total", period + 1).over(window), F.lit(0)
            )
            return trailing_sum * F.lit(factor).cast("decimal(4,0)")

        long_signals = [
            F.lag("total", slow).over(window).isNotNull()
            & (scale_trailing_sum(fast, slow) > scale_trailing_sum(slow, fast))
            for fast, slow in param_grid
        ]
        price = F.col("avg_price").cast("double")
        return {
            "held": F.array(*long_signals),
            "earned": F.log(price / F.lag(price).over(window)),
        }

    running_totals = (
        bars.where(F.col("avg_price") > 0)
        .storing_hot_rows()
        .running(total=RunningAggregate(F.col("avg_price")))
    )
    # Leave precision headroom for the subtraction and multiplication; otherwise Spark would reduce the decimal scale.
    running_totals = running_totals.with_columns(
        total=F.col("total").cast("decimal(32,10)")
    )
    bar_returns = running_totals.framed(
        build_signals_and_returns, before=max(*fast_periods, *slow_periods) + 1
    ).rows.where(F.col("earned").isNotNull())
    is_test = F.col("window_start") >= utc_timestamp_literal(test_start)

    def sum_returns(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("earned")).otherwise(0.0))

    trials = [
        F.struct(
            F.lit(fast).alias("fast_bars"),
            F.lit(slow).alias("slow_bars"),
            sum_returns(F.col("held")[i] & ~is_test).alias("train_return"),
            F.count_if(F.col("held")[i] & is_test).alias("held_steps"),
            sum_returns(F.col("held")[i] & is_test).alias("test_return"),
        )
        for i, (fast, slow) in enumerate(param_grid)
    ]
    trial_results = bar_returns.groupBy("symbol").agg(
        F.array(*trials).alias("trials"),
        sum_returns(is_test).alias("hold_return"),
        F.count_if(~is_test).alias("steps"),
    )
    best_trial = F.filter(
        "trials",
        lambda trial: trial["train_return"]
        >= F.array_max("trials.train_return") - _TIE_TOLERANCE,
    )[0]
    return (
        trial_results.where(F.col("steps") >= min_train_steps)
        .withColumn("best", best_trial)
        .select("symbol", "best.*", "hold_return")
    )
