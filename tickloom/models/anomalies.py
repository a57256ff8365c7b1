"""Per-symbol anomaly scoring for bars.

A symbol's profile consists of a bivariate normal distribution of log-scaled price change and volume,
plus the fraction of its bars in each hour of the day. Profiles are stored as additive sufficient
statistics. This allows leave-one-out scoring, so an outlier cannot mask itself, and smoothing with
a few pseudo-observations, which stabilizes estimates for symbols with little history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import finite_or_null
from tickloom.operators.skew import lookup_join
from tickloom.sources.scratch import materialize

_HOURS_PER_DAY = 24
_PRIOR_BARS = 5
_MIN_VARIANCE = 0.05
_MAX_CORRELATION = 0.9


def anomaly_scores(bars: DataFrame) -> DataFrame:
    """Compute an anomaly score per bar. 0 is the most typical, and each extra point means e times less likely.

    ``change_z`` and ``volume_z`` are z-scores, null where the input is missing. ``hour_surprise``
    compares the bar's hour with the symbol's busiest hour. ``main_reason`` is the largest
    component of the score: 'price_change', 'volume' or 'time_of_day'.
    """
    basis_points = 1e4 * F.try_divide(
        F.col("price_change").cast("double"), F.abs(F.col("avg_price").cast("double"))
    )
    features_df = bars.select(
        "symbol",
        "window_start",
        finite_or_null(F.asinh(basis_points)).alias("change"),
        F.asinh("total_volume").alias("volume"),
        F.hour("window_start").alias("hour"),
    )
    sums = [F.sum(term).alias(name) for name, term in _profile_terms().items()]
    hourly_counts = F.array(
        *[F.count_if(F.col("hour") == hour) for hour in range(_HOURS_PER_DAY)]
    ).alias("hours")
    profiles_df = materialize(
        features_df.groupBy("symbol").agg(*sums, hourly_counts), "profiles"
    )
    global_stats = (
        profiles_df.agg(*[F.sum(name).alias(name) for name in _profile_terms()])
        .collect()[0]
        .asDict()
    )

    leave_one_out_stats = {
        name: F.col(name) - term for name, term in _profile_terms().items()
    }
    scored_df = lookup_join(features_df, profiles_df, ["symbol"]).withColumns(
        leave_one_out_stats
    )
    scored_df = scored_df.withColumns(
        _moments("change", global_stats) | _moments("volume", global_stats)
    )
    smoothed_hour_count = F.get("hours", "hour") - 1 + _PRIOR_BARS / _HOURS_PER_DAY
    scored_df = scored_df.select(
        "symbol",
        "window_start",
        *[
            ((F.col(x) - F.col(f"{x}_mean")) / F.col(f"{x}_spread")).alias(f"{x}_z")
            for x in ("change", "volume")
        ],
        F.log(
            (F.array_max("hours") - 1 + _PRIOR_BARS / _HOURS_PER_DAY)
            / smoothed_hour_count
        ).alias("hour_surprise"),
        _clamped_correlation().alias("correlation"),
    )
    return scored_df.withColumns(_score_columns()).drop("correlation")


def _profile_terms() -> dict[str, Column]:
    """Return a single bar's contribution to each sufficient statistic in its symbol's profile."""
    change, volume = F.col("change"), F.col("volume")
    has_both = change.isNotNull() & volume.isNotNull()
    terms = {
        "both_count": F.when(has_both, 1.0),
        "both_change": F.when(has_both, change),
        "both_volume": F.when(has_both, volume),
        "both_product": change * volume,
    }
    for name, value in (("change", change), ("volume", volume)):
        terms |= {
            f"{name}_count": F.when(value.isNotNull(), 1.0),
            f"{name}_sum": value,
            f"{name}_square": value**2,
        }
    return {name: F.coalesce(term, F.lit(0.0)) for name, term in terms.items()}


def _moments(name: str, global_stats: dict[str, float | None]) -> dict[str, Column]:
    """Return a feature's per-symbol mean and standard deviation, shrinking the variance towards the global variance."""
    global_count = global_stats[f"{name}_count"] or 1.0
    global_mean = (global_stats[f"{name}_sum"] or 0.0) / global_count
    global_variance = (
        global_stats[f"{name}_square"] or 0.0
    ) / global_count - global_mean**2
    count = F.col(f"{name}_count")
    total = F.col(f"{name}_sum")
    mean = F.coalesce(F.try_divide(total, count), F.lit(global_mean))
    variance = (
        F.col(f"{name}_square") - mean * total + _PRIOR_BARS * global_variance
    ) / (count + _PRIOR_BARS)
    return {
        f"{name}_mean": mean,
        f"{name}_spread": F.sqrt(F.greatest(variance, F.lit(_MIN_VARIANCE))),
    }


def _clamped_correlation() -> Column:
    mean_correction = F.coalesce(
        F.try_divide(F.col("both_change") * F.col("both_volume"), "both_count"),
        F.lit(0.0),
    )
    covariance = (F.col("both_product") - mean_correction) / (
        F.col("both_count") + _PRIOR_BARS
    )
    correlation = covariance / (F.col("change_spread") * F.col("volume_spread"))
    return F.greatest(
        F.least(correlation, F.lit(_MAX_CORRELATION)), F.lit(-_MAX_CORRELATION)
    )


def _score_columns() -> dict[str, Column]:
    change_z = F.col("change_z")
    volume_z = F.col("volume_z")
    correlation = F.col("correlation")
    mahalanobis_sq = (
        change_z**2 - 2 * correlation * change_z * volume_z + volume_z**2
    ) / (1 - correlation**2)
    distance_sq = F.coalesce(mahalanobis_sq, change_z**2, volume_z**2, F.lit(0.0))
    terms = {
        "price_change": change_z**2 / 2,
        "volume": volume_z**2 / 2,
        "time_of_day": F.col("hour_surprise"),
    }
    largest = F.greatest(
        *[
            F.struct(term.alias("size"), F.lit(name).alias("name"))
            for name, term in terms.items()
        ]
    )
    return {
        "anomaly_score": distance_sq / 2 + F.col("hour_surprise"),
        "main_reason": largest["name"],
    }
