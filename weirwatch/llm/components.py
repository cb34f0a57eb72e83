"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirwatch.sources.folders import materialize


def find_component_roots(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its connected component.

    ``pairs_df`` is a two-column edge list. The algorithm takes O(log^2 n) iterations for a
    component of size n, and the edge count never grows. Adjacency lists are never collected:
    minimums are partially aggregated before the shuffle, and Spark can split the joins when a
    high-degree node skews them.
    """
    src, dst = pairs_df.columns
    oriented_df = pairs_df.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges_df = materialize(
        oriented_df.filter(F.col("node") != F.col("root")).distinct(), "links"
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)), "links")
    return edges_df


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    # The extra exchange separates the aggregate from the join so Spark can split skewed partitions.
    return edges_df.groupBy("node").agg(F.min("root").alias("least")).hint("rebalance")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    return edges_df.join(min_neighbours_df, "root", "left").select(
        "node", F.least("least", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = edges_df.join(_min_neighbours(edges_df), "node")
    return joined_df.select(
        relinked_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "end")
    )
    has_extra_edges = (F.max("is_leaf") == 1) & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("end")
        .agg(has_extra_edges.alias("has_more"))
        .filter("has_more")
        .isEmpty()
    )
