"""PageRank on a weighted directed graph."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.records import union_by_name
from wardflow.operators.skew import Skew, salted_join
from wardflow.sources.scratch import checkpoint_to_storage

_CHECKPOINT_INTERVAL = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Return the PageRank ``score`` of each ``node``, normalised to sum to 1.

    ``edges`` has bigint ``origin`` and ``target`` and a ``weight``, and is scanned more than once. A
    zero-weight edge only declares its nodes. The random walk follows an edge with probability ``damping``
    and otherwise teleports to a random node. It always teleports from dangling nodes.

    Each iteration is a join and a sum. Every few iterations the scores are checkpointed and three aggregates
    are collected. The scores have converged once an iteration's relative L1 change is within ``tolerance``.
    """
    transitions = checkpoint_to_storage(_build_transitions(edges, damping))
    skew = Skew.measure(transitions, ["node"])
    scores = transitions.where("jumping IS NOT NULL").selectExpr("node", "1D AS score")
    teleport_mass = 1 - damping
    # The error shrinks by at least the damping factor per iteration, so twice the implied iteration count is ample.
    for _ in range(2 * math.ceil(math.log(tolerance, damping) / _CHECKPOINT_INTERVAL)):
        for _ in range(_CHECKPOINT_INTERVAL):
            scores = (
                skew.join(transitions, scores.select("node", "score"))
                .groupBy(F.col("target").alias("node"))
                .agg(
                    F.expr(f"{teleport_mass!r}D + sum(score * chance) AS score"),
                    F.expr("max(nvl2(jumping, score, NULL)) AS previous"),
                    F.expr("max(jumping) AS jumping"),
                )
            )
        scores = checkpoint_to_storage(scores)
        # Any teleport mass gives the same normalised scores, but conserving the total score converges fastest.
        stats = scores.selectExpr(
            "sum(score)", "sum(abs(score - previous))", "avg(score * jumping)"
        )
        total, delta, teleport_mass = stats.first()
        if total is None or delta <= tolerance * total:
            return scores.select("node", (F.col("score") / total).alias("score"))
    raise RuntimeError(f"The scores still move by {delta / total:.1e} in a step")


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Return edge transition probabilities (``chance``) and self-loops with teleport probabilities (``jumping``)."""
    endpoints = edges.selectExpr(
        "stack(2, origin, double(weight), target, 0D) AS (node, weight)"
    )
    nodes = endpoints.groupBy("node").agg(F.sum("weight").alias("leaving"))
    positive_edges = edges.where("weight > 0").withColumnRenamed("origin", "node")
    outgoing = salted_join(positive_edges, nodes, ["node"])
    return union_by_name(
        outgoing.selectExpr(
            "node", "target", f"{damping}D * weight / leaving AS chance"
        ),
        nodes.selectExpr(
            "node",
            "node AS target",
            "0D AS chance",
            f"1 - if(leaving > 0, {damping}D, 0) AS jumping",
        ),
    )
