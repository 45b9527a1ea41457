"""Distributed connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendrank.llm.skew import with_group_aggregates
from lendrank.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return every non-root `node` with its `root`, the smallest node in its component.

    `edges` has two columns of node ids. Edge direction, duplicate edges and self-loops are ignored. The number of
    iterations is logarithmic in component size, and no iteration collects a node's adjacency list.
    """
    src, dst = map(F.col, edges.columns)
    edges = (
        edges.filter(src != dst)
        .select(F.greatest(src, dst), F.least(src, dst))
        .toDF("node", "root")
    )
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("root", "node"))
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter("root > node")
    return larger_neighbours.select("root", F.least("node", "lowest")).toDF(
        "node", "root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        _with_min_neighbour(edges)
        .select(relinked_node.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, "node", [F.min("root").alias("lowest")], spread_by=["root"]
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that points to a root has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").isEmpty()
