"""Trend indicators based on each bar's average price. The functions take a ``priced_bar_series``."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.prices import change_direction
from tickloom.operators.bars import with_bar_changes
from tickloom.operators.series import RunningAggregate, Series
from tickloom.operators.swings import find_reversals

# A price must clear a band by this fraction of the middle band, so floating-point error cannot trigger a breakout.
_BREAKOUT_MARGIN = 1e-6


def bar_trend(bars: Series) -> DataFrame:
    """Compute each bar's price change and direction relative to the previous bar."""
    change = F.col("avg_change")
    change_pct = F.try_divide(
        100 * change.cast("double"), F.col("previous_price").cast("double")
    )
    return with_bar_changes(bars).rows.select(
        "symbol",
        "window_start",
        "avg_price",
        "previous_start",
        change,
        change_pct.alias("change_pct"),
        change_direction(change).alias("direction"),
    )


def trend_runs(bars: Series, min_steps: int = 3) -> DataFrame:
    """Find maximal runs of at least ``min_steps`` consecutive bar-to-bar price increases or decreases."""

    def build_step_columns(window: WindowSpec) -> dict[str, Column]:
        prices = [F.lag("avg_price", offset).over(window) for offset in range(3)]
        return {
            "from_start": F.lag("window_start").over(window),
            "from_price": prices[1],
            "direction": _compare_direction(prices[0], prices[1]),
            "direction_before": _compare_direction(prices[1], prices[2]),
        }

    steps = (
        bars.storing_hot_rows()
        .framed(build_step_columns, before=2)
        .where(F.col("direction").isNotNull())
    )
    new_run_start = F.when(
        ~F.col("direction").eqNullSafe(F.col("direction_before")), F.col("from_start")
    )
    runs = (
        steps.running(run_start=RunningAggregate(new_run_start, "max"))
        .rows.groupBy("symbol", "run_start", "direction")
        .agg(
            F.max("window_start").alias("run_end"),
            F.count("*").alias("step_count"),
            F.min_by("from_price", "window_start").alias("start_price"),
            F.max_by("avg_price", "window_start").alias("end_price"),
        )
    )
    return runs.where(F.col("step_count") >= min_steps).select(
        "symbol",
        "run_start",
        "run_end",
        "direction",
        "step_count",
        "start_price",
        "end_price",
    )


def _compare_direction(value: Column, baseline: Column) -> Column:
    return F.when(value > baseline, "up").when(value < baseline, "down")


def detect_crossovers(bars: Series, fast: int = 5, slow: int = 20) -> DataFrame:
    """Return bars where the ``fast``-period and ``slow``-period moving averages cross, using exact comparison."""
    if not 0 < fast < slow < 10_000:
        raise ValueError(
            f"the lengths must satisfy 0 < fast < slow < 10000, not {fast} and {slow}"
        )

    def build_rolling_sums(window: WindowSpec) -> dict[str, Column]:
        return {
            "fast_sum": F.sum("avg_price").over(window.rowsBetween(1 - fast, 0)),
            "slow_sum": F.sum("avg_price").over(window.rowsBetween(1 - slow, 0)),
            "is_full": F.lag("window_start", slow - 1).over(window).isNotNull(),
        }

    def multiply_exact(column: str, multiplier: int) -> Column:
        # Reduce the operands' precision first, or Spark would reduce the product's scale to make it fit.
        return F.col(column).cast("decimal(33,10)") * F.lit(multiplier).cast(
            "decimal(4,0)"
        )

    signals = (
        bars.storing_hot_rows()
        .framed(build_rolling_sums, before=slow - 1)
        .with_columns(
            direction=_compare_direction(
                multiply_exact("fast_sum", slow), multiply_exact("slow_sum", fast)
            )
        )
        .where(F.col("is_full") & F.col("direction").isNotNull())
        .running(earlier=RunningAggregate(F.col("direction"), "last", inclusive=False))
    )
    return signals.rows.where(F.col("direction") != F.col("earlier")).select(
        "symbol",
        "window_start",
        "direction",
        (F.col("fast_sum").cast("double") / fast).alias("fast_avg"),
        (F.col("slow_sum").cast("double") / slow).alias("slow_avg"),
    )


def volatility_bands(
    bars: Series, period: int = 20, num_stddev: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands over the last ``period`` prices and label each bar as above, below or inside them."""
    price = F.col("price")
    middle = F.col("middle_band")

    def build_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - period, 0)
        return {
            "middle_band": F.avg(price).over(frame),
            "deviation": F.stddev_pop(price).over(frame),
            "is_full": F.lag("window_start", period - 1).over(window).isNotNull(),
        }

    windowed = bars.with_columns(price=F.col("avg_price").cast("double")).framed(
        build_rolling_stats, before=period - 1
    )
    upper = middle + num_stddev * F.col("deviation")
    lower = middle - num_stddev * F.col("deviation")
    margin = _BREAKOUT_MARGIN * F.abs(middle)
    breakout = (
        F.when(price - upper > margin, "above")
        .when(lower - price > margin, "below")
        .otherwise("inside")
    )
    return windowed.rows.where("is_full").select(
        "symbol",
        "window_start",
        middle,
        upper.alias("upper_band"),
        lower.alias("lower_band"),
        breakout.alias("breakout"),
    )


def detect_swings(bars: Series, reversal_threshold: float = 0.01) -> DataFrame:
    """Find the peaks and troughs that split each symbol's positive prices into uptrends and downtrends."""
    reversals = find_reversals(
        bars.where(F.col("avg_price") > 0), "avg_price", reversal_threshold
    )
    return reversals.select(
        "symbol",
        F.col("extreme.time").alias("window_start"),
        F.col("extreme.price").alias("avg_price"),
        F.when(F.col("extreme.price") > F.col("price"), "peak")
        .otherwise("trough")
        .alias("kind"),
        F.col("time").alias("confirmed_at"),
    )
