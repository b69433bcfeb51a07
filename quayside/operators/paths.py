"""All-pairs shortest paths in a weighted directed graph."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.frames import union_all
from quayside.sources.workspace import checkpoint


def cheapest_paths(edges: DataFrame) -> DataFrame:
    """Find the minimum ``cost`` from each ``source`` to every other reachable ``target``.

    ``legs`` is the fewest edges on a path with that cost. ``edges`` has one row per ``source``
    and ``target``, no self-loops, and a non-negative whole-number ``cost``. It is scanned in every
    iteration, so it should be materialized. Iteration ``n`` extends only the best known paths
    with ``n`` legs, and the search stops when there are none.
    """
    next_edges = edges.select(
        F.col("source").alias("via"), "target", F.col("cost").alias("step")
    )
    best_paths = edges.select("source", "target", "cost", F.lit(1).alias("legs"))
    for num_legs in count(1):
        frontier = best_paths.where(F.col("legs") == num_legs)
        if frontier.isEmpty():
            return best_paths
        candidate_paths = (
            frontier.withColumnRenamed("target", "via")
            .join(next_edges, "via")
            .where(F.col("source") != F.col("target"))
            .select("source", "target", (F.col("cost") + F.col("step")).alias("offer"))
        )
        current_cost = F.min("cost")
        candidate_cost = F.min("offer")
        is_improved = current_cost.isNull() | (candidate_cost < current_cost)
        best_paths = checkpoint(
            union_all([best_paths, candidate_paths])
            .groupBy("source", "target")
            .agg(
                F.least(current_cost, candidate_cost).alias("cost"),
                F.when(is_improved, num_legs + 1)
                .otherwise(F.min("legs"))
                .alias("legs"),
            )
        )
