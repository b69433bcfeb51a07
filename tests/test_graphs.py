"""Test graph operators and network queries against brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict, namedtuple

import numpy as np
import pytest

from quayside.lake import Lake
from quayside.network import queries
from quayside.network.transfers import TRANSFER_TABLE
from quayside.operators.components import connected_components
from quayside.operators.pagerank import pagerank
from quayside.operators.paths import cheapest_paths
from quayside.operators.spread import trace_affected_legs
from quayside.operators.transport import solve_transport
from tests.records import write_input_tables
from tests.support import fetch_sql_rows, values

Leg = namedtuple("Leg", "group source target departs arrives leg_id")


def solve_pagerank(edge_weights: dict) -> dict:
    """Compute the PageRank fixed point directly by solving a linear system."""
    nodes = sorted({node for edge in edge_weights for node in edge})
    num_nodes = len(nodes)
    matrix = np.array(
        [[edge_weights.get((a, b), 0) for b in nodes] for a in nodes], dtype=float
    )
    matrix[matrix.sum(axis=1) == 0] = 1
    matrix /= matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * matrix.T, np.full(num_nodes, 0.15 / num_nodes)
    )
    return dict(zip(nodes, scores))


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = list(range(300))
    random.Random(0).shuffle(chain)
    edges = [
        *itertools.pairwise(chain),
        *((999, n) for n in range(500, 600)),
        (700, 700),
    ]
    roots = dict(
        values(connected_components(spark.createDataFrame(edges * 2, "a int, b int")))
    )
    assert roots == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_cheapest_paths_minimizes_cost_then_leg_count(spark):
    edges = [
        *((n, n + 1, 1) for n in range(6)),
        (0, 2, 2),
        (0, 6, 7),
        (6, 0, 0),
        (8, 9, 5),
    ]
    paths_df = cheapest_paths(
        spark.createDataFrame(edges, "source int, target int, cost int")
    )
    best_paths = {
        (source, target): (cost, leg_count)
        for source, target, cost, leg_count in values(paths_df)
    }
    assert len(best_paths) == 7 * 6 + 1
    assert (best_paths[0, 2], best_paths[0, 6], best_paths[5, 2], best_paths[8, 9]) == (
        (2, 1),
        (6, 5),
        (3, 3),
        (5, 1),
    )


@pytest.mark.parametrize("senders", [1, 2, 6])
def test_pagerank_converges_to_fixed_point(spark, senders):
    edges = [(a, b) for a in range(senders) for b in range(1, 7) if a != b]
    edge_weights = {(f"n{a}", f"n{b}"): 1 + (a * b) % 5 for a, b in edges}
    rows = [(*edge, weight) for edge, weight in edge_weights.items()]
    scores_df = pagerank(spark.createDataFrame(rows, ["source", "target", "weight"]))
    assert dict(values(scores_df)) == pytest.approx(
        solve_pagerank(edge_weights), abs=1e-10
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_warehouse_flow_rank_matches_reference_pagerank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    edge_weights = Counter()
    units_sent = Counter()
    units_received = Counter()
    for row in fetch_sql_rows("clean_shipments", data_dir):
        origin, destination = route = row["origin_warehouse"], row["dest_warehouse"]
        if row["quantity_units"] > 0 and "Unknown" not in route:
            edge_weights[route] += row["quantity_units"]
            units_sent[origin] += row["quantity_units"]
            units_received[destination] += row["quantity_units"]
    expected = [
        (
            warehouse,
            units_sent[warehouse],
            units_received[warehouse],
            pytest.approx(score, abs=1e-10),
        )
        for warehouse, score in solve_pagerank(edge_weights).items()
    ]
    assert sorted(values(queries.warehouse_flow_rank(spark, data_dir))) == expected


@pytest.mark.usefixtures("tiny_tasks")
def test_in_task_and_join_based_tracing_match_reference(spark):
    rng = random.Random(3)
    legs = []
    for leg_id, group in enumerate(["hot"] * 150 + [f"g{n % 30}" for n in range(300)]):
        source, target = rng.sample(
            "ABCDEFGHIJKLMNOP"[: 16 if group == "hot" else 4], 2
        )
        departs = rng.randrange(6)
        legs.append(
            Leg(group, source, target, departs, departs + rng.randrange(3), leg_id)
        )
    latest_first = sorted(legs, key=lambda leg: (leg.departs, leg.leg_id), reverse=True)
    expected = list({leg.group: leg for leg in latest_first}.values())
    for inbound in expected:
        outbound_legs = (
            leg
            for leg in legs
            if (leg.group, leg.source) == (inbound.group, inbound.target)
        )
        expected += {
            leg for leg in outbound_legs if leg.departs >= inbound.arrives
        } - set(expected)
    assert sorted(values(trace_affected_legs(spark.createDataFrame(legs)))) == sorted(
        expected
    )


def test_trace_affected_legs_uses_multiple_partitions_for_small_input(spark):
    legs_df = spark.createDataFrame(
        [Leg(f"g{n}", "A", "B", 0, 1, n) for n in range(100)]
    )
    assert (
        trace_affected_legs(legs_df)
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 4
    )


def test_solve_transport_matches_brute_force_optimum():
    rng = np.random.default_rng(0)
    plans = np.array(list(itertools.product(range(4), repeat=9))).reshape(-1, 3, 3)
    units_sent = plans.sum(axis=2)
    units_received = plans.sum(axis=1)
    for _ in range(60):
        supply, demand = rng.integers(1, 4, (2, 3))
        has_route = rng.random((3, 3)) < 0.7
        unit_cost = rng.choice([0.1, 0.2, 0.3, 0.7, 5.0], (3, 3))
        feasible_plans = plans[
            (units_sent <= supply).all(axis=1) & (units_received <= demand).all(axis=1)
        ]
        feasible_plans = feasible_plans[~feasible_plans[:, ~has_route].any(axis=1)]
        optimum = min(
            (-plan.sum(), (plan * unit_cost).sum()) for plan in feasible_plans
        )
        plan = solve_transport(supply, demand, np.where(has_route, unit_cost, np.inf))
        assert (feasible_plans == plan).all(axis=(1, 2)).any()
        assert (-plan.sum(), (plan * unit_cost).sum()) == pytest.approx(optimum)


def test_transfers_maximize_units_before_minimizing_cost(spark, tmp_path):
    stock_levels = {
        "A": (16, 10),
        "B": (6, -3),
        "C": (-8, 4),
        "D": (0, 6),
        "X": (99, 0),
    }
    freight_by_route = {
        "AC": "10",
        "AD": "20",
        "BC": "90",
        "BD": None,
        "DB": "1",
        "XD": "1",
    }
    data_dir = write_input_tables(
        tmp_path / "data",
        inventory_raw=[
            {"product_code": "lonely", "stock_units": None, "reorder_point": None},
            *(
                {
                    "warehouse": name,
                    "stock_units": str(stock),
                    "reorder_point": str(reorder_point),
                }
                for name, (stock, reorder_point) in stock_levels.items()
            ),
        ],
        shipments_raw=[
            {
                "origin_warehouse": origin,
                "dest_warehouse": destination,
                "freight_cost_usd": cost,
            }
            for (origin, destination), cost in freight_by_route.items()
        ],
        known_warehouses=[{"warehouse": name, "region_code": "R"} for name in "ABCD"],
    )
    totals_df = queries.least_cost_stock_transfers(spark, data_dir, tmp_path)
    assert sorted(values(totals_df)) == [("007", 12, 10, 55.0), ("lonely", 1, 0, 0.0)]
    transfers_df = Lake(spark, tmp_path).gold.read(TRANSFER_TABLE)
    assert sorted(values(transfers_df)) == [
        ("007", "A", "D", 5, 10.0),
        ("007", "B", "C", 5, 45.0),
    ]


def test_sample_transfers_do_not_exceed_shortfall_or_surplus(
    spark, sample_dir, tmp_path
):
    queries.least_cost_stock_transfers(spark, sample_dir, tmp_path)
    net_outflow = defaultdict(int)
    transfers_df = Lake(spark, tmp_path).gold.read(TRANSFER_TABLE)
    for product_code, origin, destination, units, _ in values(transfers_df):
        net_outflow[origin, product_code] += units
        net_outflow[destination, product_code] -= units
    assert net_outflow
    for row in fetch_sql_rows("upsert_current_stock", sample_dir):
        surplus = max(row["stock_units"], 0) - max(row["reorder_point"], 0) - 1
        assert (
            min(surplus, 0)
            <= net_outflow[row["warehouse"], row["product_code"]]
            <= max(surplus, 0)
        )
