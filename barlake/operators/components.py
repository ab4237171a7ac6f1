"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter.
Each step is a pre-aggregated minimum and a join, so no neighbourhood is ever collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, greatest, least

from barlake.operators.skew import join_lookup
from barlake.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column undirected edge list to its ``root``, the smallest node in its component.

    Root nodes do not get a row of their own.
    """
    left, right = edges.columns
    directed_edges = edges.select(
        greatest(left, right).alias("node"), least(left, right).alias("root")
    )
    current_edges = materialize(directed_edges.filter("node != root").distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return join_lookup(edges, min_neighbours, ["root"], "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = join_lookup(edges, min_neighbours, ["node"], "inner")
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node has a single root, and no root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("mentions"), bool_or("has_root").alias("has_root")
    )
    return degrees.filter("has_root AND mentions > 1").isEmpty()
