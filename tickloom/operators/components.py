"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.skew import lookup_join
from tickloom.sources.scratch import materialize


def component_roots(links: DataFrame) -> DataFrame:
    """Given (node, parent) edges, return one row per linked node, with its component's minimum node as parent.

    The root itself has no row. The number of iterations is logarithmic in the length of the longest path.
    """
    links = materialize(_orient_edges(links), "links")
    while not _is_star_forest(links):
        links = materialize(
            _small_star(materialize(_large_star(links), "links")), "links"
        )
    return links


def _orient_edges(links: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "parent").alias("node"), F.least(
        "node", "parent"
    ).alias("parent")
    return links.where(F.col("node") != F.col("parent")).select(*endpoints).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every node with a parent has exactly one edge."""
    endpoints = links.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_child").alias("parents"), F.count("*").alias("links")
    )
    return degrees.where((F.col("parents") > 0) & (F.col("links") > 1)).isEmpty()


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Reattach each child to its parent's minimum parent, if there is one."""
    joined = lookup_join(
        links, _min_parents(links).withColumnRenamed("node", "parent"), ["parent"]
    )
    return _orient_edges(
        joined.select("node", F.coalesce("least", "parent").alias("parent"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    joined = lookup_join(links, _min_parents(links), ["node"])
    return _orient_edges(
        joined.select(
            F.explode(F.array("node", "parent")).alias("node"),
            F.col("least").alias("parent"),
        )
    )
