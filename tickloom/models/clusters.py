"""K-means clustering of symbols by trading behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.sources.scratch import cached, materialize

FEATURES = ["log_trades", "log_price", "active_hours"]

# K-means initialization depends on partitioning, so the partition count is fixed.
_NUM_PARTITIONS = 8
# Features are rounded to this many decimals to remove floating-point noise caused by summation order.
_DECIMALS = 9


def symbol_profiles(trades: DataFrame, min_trades: int = 20) -> DataFrame:
    """Compute each symbol's log trade count, log mean price and number of distinct hours of the day with trades."""
    active_hours = F.bit_count(F.bit_or(F.expr("shiftleft(1, hour(event_time))")))
    stats_df = trades.groupBy("symbol").agg(
        F.count("*").alias("trades"),
        F.log(F.avg("price")).alias("log_price"),
        active_hours.alias("active_hours"),
    )
    profiles_df = stats_df.where(F.col("trades") >= min_trades).withColumn(
        "log_trades", F.log("trades")
    )
    return profiles_df.select("symbol", *FEATURES)


def cluster_symbols(profiles_df: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Fit k-means on the standardized features and add each symbol's cluster as ``cluster_no``.

    Clusters are numbered in ascending order of trade count. Training data is repartitioned and sorted
    deterministically, so the result does not depend on the input partitioning.
    """
    profiles_df = materialize(profiles_df, "profiles")
    features = [F.round(F.col(name).cast("double"), _DECIMALS) for name in FEATURES]
    count, means, stddevs = profiles_df.agg(
        F.count("*"),
        F.array(*map(F.avg, features)),
        F.array(*map(F.stddev_pop, features)),
    ).collect()[0]
    if not count:
        return profiles_df.withColumn("cluster_no", F.lit(0))

    def standardize(value: Column, mean: float, stddev: float) -> Column:
        return F.round((value - mean) / stddev, _DECIMALS) if stddev else F.lit(0.0)

    scaled_df = profiles_df.withColumn(
        "features",
        array_to_vector(F.array(*map(standardize, features, means, stddevs))),
    )
    sorted_df = scaled_df.repartition(_NUM_PARTITIONS, "symbol").sortWithinPartitions(
        "symbol"
    )
    with cached(sorted_df.select("features")) as training_df:
        model = KMeans(k=num_clusters, seed=0, maxIter=100, tol=0.01).fit(training_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(scaled_df).select(
        *profiles_df.columns, cluster_ids[F.col("prediction")].alias("cluster_no")
    )
