"""Weighted PageRank (Page, Brin, Motwani and Winograd, 1999)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from playledger.operators.joins import lookup, repeated_join
from playledger.operators.skew import find_hot_keys
from playledger.sources.scratch import checkpoint, materialize

ITERATIONS_PER_CHECKPOINT = 5


def _build_transition_edges(
    edges: DataFrame, nodes: DataFrame, num_nodes: int, virtual_id: int
) -> DataFrame:
    """Compute the transition probability (``share``) from each source to each target.

    Dangling nodes distribute their score uniformly to all nodes. To avoid a separate job to sum
    their scores on every iteration, the total is tracked as the score of a virtual node. That node
    links uniformly to all nodes and receives a copy of every edge into a dangling node.
    """
    out_weights = nodes.selectExpr("node AS source", "out_weight")
    transitions = (
        lookup(edges, out_weights, "source")
        .selectExpr("source", "target", "weight / out_weight AS share")
        .union(nodes.selectExpr(f"{virtual_id}L", "node", f"1D / {num_nodes}"))
    )
    dangling = nodes.where("out_weight = 0").selectExpr(
        "node AS target", "true AS is_dead_end"
    )
    virtual_edges = (
        lookup(transitions, dangling, "target", "left")
        .where(f"is_dead_end OR source = {virtual_id}L")
        .groupBy("source")
        .agg(expr(f"{virtual_id}L"), expr("sum(if(is_dead_end, share, 0))"))
    )
    return transitions.union(virtual_edges)


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return the ``score`` and ``in_weight`` of each ``node`` after a fixed number of iterations.

    ``edges`` has bigint columns ``source`` and ``target`` and a positive ``weight``. Scores start
    uniform and always sum to 1. Edges are shuffled once; iterations shuffle only scores and sums.
    """
    edges = materialize(edges)
    endpoints_sql = (
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, gives, takes)"
    )
    nodes = materialize(
        edges.selectExpr(endpoints_sql)
        .groupBy("node")
        .agg(F.sum("gives").alias("out_weight"), F.sum("takes").alias("in_weight"))
    )
    num_nodes, num_dangling, virtual_id = nodes.selectExpr(
        "greatest(count(*), 1)",
        "count_if(out_weight = 0)",
        "coalesce(min(node), 0) - 1",
    ).first()
    transitions = materialize(
        _build_transition_edges(edges, nodes, num_nodes, virtual_id)
    )
    hot_sources = find_hot_keys(transitions, ["source"])

    uniform_score = f"if(node = {virtual_id}L, {num_dangling}, 1) / {num_nodes}"
    scores = nodes.select("node").union(nodes.selectExpr("min(node) - 1"))
    scores = scores.selectExpr("node", f"{uniform_score} AS score")
    update = (
        f"(1 - {damping}D) * {uniform_score} + {damping}D * sum(share * score) AS score"
    )
    with repeated_join(transitions, hot_sources, "target") as join_transitions:
        for iteration in range(1, iterations + 1):
            contribs = join_transitions(scores.withColumnRenamed("node", "source"))
            scores = (
                contribs.withColumnRenamed("target", "node")
                .groupBy("node")
                .agg(expr(update))
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = checkpoint(scores)
    return scores.join(nodes, "node").select("node", "score", "in_weight")
