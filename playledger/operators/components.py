"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the longest path length, and the edge count never grows. Each step
computes a minimum per node, which Spark pre-aggregates regardless of node degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from playledger.operators.joins import lookup, salted_lookup
from playledger.sources.scratch import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum id in its neighbourhood."""
    min_ids = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return lookup(edges, min_ids, "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum id among them."""
    min_ids = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    return (
        lookup(edges, min_ids, "high")
        .selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge, which leads directly to a root."""
    return (
        edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
        .groupBy("node")
        .agg(expr("bool_or(points) AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def find_component_roots(id_pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum id in its connected component.

    ``id_pairs`` is a two-column edge list. Roots and isolated nodes have no row in the result.
    """
    endpoints = id_pairs.toDF("one", "other").where("one != other")
    edges = endpoints.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_large_star(_small_star(edges)).distinct())
    return edges.toDF("node", "root")


def label_connected_components(
    nodes: DataFrame, node_col: str, memberships: DataFrame, label_col: str
) -> DataFrame:
    """Add ``label_col`` to ``nodes``, holding the minimum id in each node's component.

    ``memberships`` has the id column ``node_col``; its other columns form a group key, and nodes
    that share a key are connected. Each node is linked only to its group's minimum id, so a group
    of n nodes needs n edges. Groups that are too large for one task are salted.
    """
    memberships = materialize(memberships)
    keys = [name for name in memberships.columns if name != node_col]
    min_ids = memberships.groupBy(*keys).agg(
        F.min(node_col).alias("low"), count("*").alias("members")
    )
    edges = salted_lookup(
        memberships, min_ids.where("members > 1"), keys, node_col, scan=memberships
    )
    roots = find_component_roots(edges.select(node_col, "low"))
    labelled = nodes.join(roots.toDF(node_col, label_col), node_col, "left")
    return labelled.withColumn(label_col, coalesce(label_col, node_col))
