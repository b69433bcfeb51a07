"""Solve many small transportation problems in parallel."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.operators.skew import shuffle_tasks
from quayside.operators.tasks import encode, register_pickle_by_value

_RELATIVE_TOLERANCE = 1e-12


def min_cost_transport(lanes: DataFrame, key: str) -> DataFrame:
    """Compute the minimum-cost maximum flow for each ``key``.

    ``lanes`` has one row per key, ``source`` and ``target``, with the source's ``supply``, the
    target's ``demand`` and a ``unit_cost``. Returns the lanes with positive flow, along with their
    ``units``. Each key is solved in a single task, so the number of locations must be bounded.
    """
    schema = f"{lanes.schema.toDDL()}, units bigint"
    # The data is small but compute-heavy. With the default partition count, Spark would reuse an
    # earlier shuffle on the same key and coalesce its partitions by size.
    repartitioned_df = lanes.repartition(2 * shuffle_tasks(lanes), key)
    return repartitioned_df.groupBy(key).applyInArrow(
        lambda table: _solve_group(table), schema
    )


def solve_transport(
    supply: np.ndarray, demand: np.ndarray, cost: np.ndarray
) -> np.ndarray:
    """Return the source-by-target flow matrix, computed with successive shortest paths.

    Unavailable lanes must have infinite cost.
    """
    flow = np.zeros(cost.shape, dtype=np.int64)
    while True:
        surplus = supply - flow.sum(axis=1)
        deficit = demand - flow.sum(axis=0)
        path = _find_augmenting_path(surplus > 0, deficit > 0, cost, flow)
        if not path:
            return flow
        forward_edges, reverse_edges = path[::2], path[1::2]
        units = min(
            deficit[path[0][1]],
            surplus[path[-1][0]],
            *(flow[edge] for edge in reverse_edges),
        )
        for edge in forward_edges:
            flow[edge] += units
        for edge in reverse_edges:
            flow[edge] -= units


def _solve_group(lanes: pa.Table) -> pa.Table:
    sources, (source_idx,) = encode(lanes["source"])
    targets, (target_idx,) = encode(lanes["target"])
    supply = np.zeros(len(sources), np.int64)
    demand = np.zeros(len(targets), np.int64)
    cost = np.full((len(sources), len(targets)), np.inf)
    supply[source_idx] = lanes["supply"].to_numpy()
    demand[target_idx] = lanes["demand"].to_numpy()
    cost[source_idx, target_idx] = lanes["unit_cost"].to_numpy()
    units = solve_transport(supply, demand, cost)[source_idx, target_idx]
    return lanes.append_column("units", pa.array(units)).filter(units > 0)


def _find_augmenting_path(
    has_surplus: np.ndarray, has_deficit: np.ndarray, cost: np.ndarray, flow: np.ndarray
) -> list[tuple[int, int]]:
    """Return the cheapest augmenting path in the residual graph, or an empty list if none exists.

    The path runs from a target with unmet demand back to a source with remaining supply,
    alternating between forward and reverse edges.
    """
    tolerance = _RELATIVE_TOLERANCE * cost.max(where=np.isfinite(cost), initial=0.0)
    reverse_cost = np.where(flow > 0, -cost, np.inf).T
    source_dist = np.where(has_surplus, 0.0, np.inf)
    prev_target = np.full(len(has_surplus), -1)
    target_dist = np.full(len(has_deficit), np.inf)
    prev_source = np.full(len(has_deficit), -1)

    def relax(
        from_dist: np.ndarray, weights: np.ndarray, dist: np.ndarray, prev: np.ndarray
    ) -> bool:
        new_dist = from_dist[:, None] + weights
        improved = new_dist.min(axis=0) < dist - tolerance
        dist[improved], prev[improved] = (
            new_dist.min(axis=0)[improved],
            new_dist.argmin(axis=0)[improved],
        )
        return improved.any()

    while relax(source_dist, cost, target_dist, prev_source):
        relax(target_dist, reverse_cost, source_dist, prev_target)

    distance = np.where(has_deficit, target_dist, np.inf)
    target = distance.argmin() if np.isfinite(distance).any() else -1
    path = []
    while target >= 0:
        source = prev_source[target]
        path.append((source, target))
        target = prev_target[source]
        if target >= 0:
            path.append((source, target))
    return path


register_pickle_by_value(__name__)
