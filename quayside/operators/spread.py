"""Temporal reachability over timestamped legs, computed independently for each group."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.dedup import first_per_key
from quayside.operators.frames import union_all
from quayside.operators.skew import max_group_rows, shuffle_tasks, split_hot_groups
from quayside.operators.tasks import encode, register_pickle_by_value
from quayside.sources.workspace import materialize

_BUCKETS_PER_TASK = 4


def trace_affected_legs(legs: DataFrame) -> DataFrame:
    """Return each group's earliest leg and all legs transitively affected by it.

    A leg is affected if it departs from a node at or after an affected leg's arrival there.

    ``legs`` must have non-null ``group``, ``source``, ``target``, ``departs`` and ``arrives``
    columns and a unique, non-null ``leg_id`` tiebreaker; other columns pass through. Regular
    groups are traversed in memory after one shuffle, and hot groups with iterative joins.
    """
    legs = materialize(legs)
    regular_df, hot_df = split_hot_groups(legs, ["group"])
    num_tasks = shuffle_tasks(legs)
    num_buckets = _BUCKETS_PER_TASK * num_tasks + legs.count() // max_group_rows(
        legs.sparkSession
    )
    traced = (
        regular_df.withColumn(
            "_bucket", F.pmod(F.xxhash64("group"), F.lit(num_buckets))
        )
        .repartition(num_tasks, "_bucket")
        .groupBy("_bucket")
        .applyInArrow(
            lambda table: _trace_in_task(table.drop_columns("_bucket")), legs.schema
        )
    )
    return (
        traced
        if hot_df is None
        else traced.unionByName(_trace_by_joins(materialize(hot_df)))
    )


def _trace_in_task(legs: pa.Table) -> pa.Table:
    legs = legs.sort_by([("departs", "ascending"), ("leg_id", "ascending")])
    departs, arrives = (
        legs[name].cast(pa.int64()).to_numpy() for name in ("departs", "arrives")
    )
    _, (group_ids,) = encode(legs["group"])
    locations, endpoints = encode(legs["source"], legs["target"])
    nodes, node_ids = np.unique(
        group_ids * len(locations) + np.stack(endpoints), return_inverse=True
    )
    source, target = node_ids.reshape(2, -1)

    earliest_arrival = np.full(len(nodes), np.iinfo(np.int64).max)
    is_affected = np.zeros(len(legs), dtype=bool)
    _, frontier = np.unique(group_ids, return_index=True)
    while len(frontier):
        is_affected[frontier] = True
        np.minimum.at(earliest_arrival, target[frontier], arrives[frontier])
        frontier = np.flatnonzero(~is_affected & (departs >= earliest_arrival[source]))
    return legs.filter(is_affected)


def _trace_by_joins(legs: DataFrame) -> DataFrame:
    """Find affected legs by relaxing each node's earliest arrival time until convergence.

    Only one row per group and node is kept between iterations.
    """

    def get_outgoing_legs(reached: DataFrame) -> DataFrame:
        nodes = reached.select("group", F.col("target").alias("source"), "reached_at")
        return legs.join(nodes, ["group", "source"]).where(
            F.col("departs") >= F.col("reached_at")
        )

    first_legs = first_per_key(legs, ["group"], ["departs", "leg_id"])
    arrivals = first_legs.select(
        "group", "target", F.col("arrives").alias("reached_at")
    )
    reached = frontier = materialize(arrivals)
    while not frontier.isEmpty():
        best_arrival = F.min("reached_at")
        new_arrival = F.min("arrives")
        reached = materialize(
            union_all(
                [
                    reached,
                    get_outgoing_legs(frontier).select("group", "target", "arrives"),
                ]
            )
            .groupBy("group", "target")
            .agg(
                F.least(best_arrival, new_arrival).alias("reached_at"),
                (best_arrival.isNull() | (new_arrival < best_arrival)).alias("lowered"),
            )
        )
        frontier = reached.where("lowered")
    downstream = get_outgoing_legs(reached).select(*legs.columns)
    return first_legs.unionByName(
        downstream.join(first_legs.select("leg_id"), "leg_id", "left_anti")
    )


register_pickle_by_value(__name__)
