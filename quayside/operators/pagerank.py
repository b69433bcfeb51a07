"""Weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.exact import sum_or_zero
from quayside.operators.skew import lookup_join
from quayside.sources.workspace import checkpoint, materialize

_CHECKPOINT_INTERVAL = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``. Scores sum to 1.

    ``edges`` is a materialized DataFrame of non-null ``source`` and ``target`` names with a
    positive ``weight``. Dangling nodes distribute their score evenly across all nodes.

    Teleport and dangling mass is held by a virtual node with a null name, which represents a
    uniform share of every real node. Each iteration is then one join and one aggregation with
    no total to collect, so several iterations run in one job. Iteration stops once a job changes
    the scores by at most ``tolerance`` (L1 norm).
    """
    nodes = checkpoint(_build_nodes(edges))
    node_count = max(nodes.count(), 1)
    transitions = _build_transitions(edges, nodes, node_count, damping)
    scores = (
        transitions.where(F.col("source").isNull())
        .select("target", "share")
        .toDF("node", "score")
    )
    total_delta = float("inf")
    while total_delta > tolerance:
        previous_scores = scores.select("node", F.col("score").alias("before"))
        for _ in range(_CHECKPOINT_INTERVAL):
            scores = (
                scores.join(transitions, F.col("node").eqNullSafe(F.col("source")))
                .groupBy(F.col("target").alias("node"))
                .agg(F.sum(F.col("score") * F.col("share")).alias("score"))
            )
        scores = checkpoint(
            scores.unionByName(previous_scores, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                sum_or_zero("score").alias("score"),
                sum_or_zero("before").alias("before"),
            )
        )
        virtual_score = F.when(F.col("node").isNull(), F.col("score"))
        score_delta = F.abs(F.col("score") - F.col("before"))
        teleport_mass, total_delta = scores.agg(
            sum_or_zero(virtual_score), sum_or_zero(score_delta)
        ).first()
    node_scores = scores.where(F.col("node").isNotNull())
    return node_scores.select(
        "node", (F.col("score") + teleport_mass / node_count).alias("score")
    )


def _build_nodes(edges: DataFrame) -> DataFrame:
    endpoints = F.array(
        F.struct(
            F.col("source").alias("node"), F.col("weight").cast("double").alias("sent")
        ),
        F.struct(F.col("target").alias("node"), F.lit(0.0).alias("sent")),
    )
    return (
        edges.select(F.inline(endpoints))
        .groupBy("node")
        .agg(F.sum("sent").alias("sent"))
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Build the transition probabilities (``share``) between nodes, including the virtual node."""
    out_weight = F.col("sent")
    virtual_node = F.lit(None)
    edge_transitions = lookup_join(
        edges, nodes.toDF("source", "sent"), ["source"]
    ).select(
        "source", "target", (damping * F.col("weight") / out_weight).alias("share")
    )
    node_transitions = edge_transitions.union(
        nodes.select(
            "node", virtual_node, F.when(out_weight > 0, 1 - damping).otherwise(1)
        )
    )
    padded_transitions = node_transitions.union(
        nodes.select(virtual_node, "node", F.lit(0))
    )
    mean_transitions = padded_transitions.groupBy("target").agg(
        (F.sum("share") / node_count).alias("share")
    )
    return materialize(
        node_transitions.union(
            mean_transitions.select(virtual_node, "target", "share")
        ).hint("rebalance")
    )
