"""Test reports on small synthetic inputs with hand-computed results.

The default shipment is 10 units of product 007 from warehouse A to B, supplied by Acme, shipped
on March 1 with a freight cost of $100 and status Delivered. The default inventory snapshot is
100 units of the same product in warehouse A at $2.50 each. Rows override these defaults.
"""

from unittest import mock

import pytest

WAREHOUSE_ROWS = [
    {"warehouse": "A", "region_code": "R"},
    {"warehouse": "Idle", "region_code": "R"},
]


def shipments(*rows):
    """Build shipment rows with sequential IDs and non-null values cast to strings."""
    return [
        {"shipment_id": str(index), **as_text(row)} for index, row in enumerate(rows, 1)
    ]


def counts(*rows):
    return list(map(as_text, rows))


def as_text(row):
    return {name: None if value is None else str(value) for name, value in row.items()}


def format_march_date(day):
    return f"2026-03-{day:02}"


def test_supplier_totals_handle_extreme_costs_and_intermediate_overflow(answer):
    rows = shipments(
        {"quantity_units": 9 * 10**18, "freight_cost_usd": "1e30"},
        {"quantity_units": 9 * 10**18, "freight_cost_usd": None},
        {"quantity_units": -9 * 10**18, "freight_cost_usd": None},
    )
    assert answer("supplier_performance", shipments_raw=rows) == [
        ("Acme", 3, 3, 0, 3.0, 1e30, 1e30, 9 * 10**18, 100.0, mock.ANY)
    ]


def test_consolidates_shipments_exactly_one_day_apart(answer):
    times = ["2026-03-01T08:00:00", "2026-03-02T08:00:00", "2026-03-03T08:00:00.000001"]
    rows = shipments(*({"ship_date": time, "freight_cost_usd": 0.1} for time in times))
    assert answer("consolidation_groups", shipments_raw=rows) == [
        ("Acme", "A", "B", "2026-03-01 08:00:00", "2026-03-02 08:00:00", 2, 1, 20, 0.2)
    ]


def test_freight_outliers_require_twenty_samples_and_exceed_upper_fence(answer):
    charges = [*range(1, 19), 45, 45.01]
    rows = [{"freight_cost_usd": charge} for charge in charges]
    rows += [
        {"dest_warehouse": "C", "freight_cost_usd": charge}
        for charge in [*range(1, 19), 999]
    ]
    assert answer("freight_outliers", shipments_raw=shipments(*rows)) == [
        (20, "20", "Acme", "A", "B", 45.01, 20, 5.0, 15.0, 45.0)
    ]


def test_abc_class_ends_at_exact_cumulative_share_threshold(answer):
    units = {"a": 80, "b": 15, "c": 5, "d": 0}
    rows = counts(
        *({"product_code": code, "stock_units": n} for code, n in units.items())
    )
    assert answer("product_abc_classes", inventory_raw=rows) == [
        ("a", 200.0, 1, 0.8, "A"),
        ("b", 37.5, 2, 0.95, "B"),
        ("c", 12.5, 3, 1.0, "C"),
    ]


def test_rolling_delay_rate_uses_28_day_window(answer):
    rows = shipments(
        {"status": "Delayed"},
        {"ship_date": format_march_date(28), "freight_cost_usd": 50},
        {"ship_date": format_march_date(29), "freight_cost_usd": None},
    )
    assert answer("route_rolling_delay_rate", shipments_raw=rows) == [
        ("A", "B", format_march_date(1), 1, 1, 1, 1.0, 100.0),
        ("A", "B", format_march_date(28), 1, 2, 1, 0.5, 75.0),
        ("A", "B", format_march_date(29), 1, 2, 0, 0.0, 50.0),
    ]


def test_backhaul_balance_compares_both_route_directions(answer):
    rows = shipments(
        {"quantity_units": 40},
        {"origin_warehouse": "B", "dest_warehouse": "A"},
        {"origin_warehouse": "C", "dest_warehouse": "A"},
        {"origin_warehouse": None},
        {"quantity_units": -5},
    )
    assert answer("route_backhaul_balance", shipments_raw=rows) == [
        ("A", "B", 40, 10, 0.75),
        ("A", "C", 0, 10, 1.0),
    ]


def test_top_routes_break_ties_by_name_and_exclude_null_averages(answer):
    rows = shipments(
        {"dest_warehouse": "C", "status": "Delayed"}, {"freight_cost_usd": None}
    )
    assert [(row[0], *row[4:]) for row in answer("top_routes", shipments_raw=rows)] == [
        ("avg_freight_cost", "A -> C", 100),
        ("delayed_shipments", "A -> C", 1),
        ("delayed_shipments", "A -> B", 0),
        ("shipment_count", "A -> B", 1),
        ("shipment_count", "A -> C", 1),
        ("total_freight_cost", "A -> C", 100),
        ("total_freight_cost", "A -> B", 0),
    ]


def test_stock_count_is_stale_after_more_than_two_intervals(answer):
    days_by_product = {"due": (4, 11), "stale": (3, 10, 10), "once": (1,)}
    rows = [
        {"product_code": code, "snapshot_date": f"2026-05-{day:02}"}
        for code, snapshot_days in days_by_product.items()
        for day in snapshot_days
    ]
    assert answer("stale_stock_counts", inventory_raw=rows) == [
        ("A", "stale", "2026-05-10", 15, 7)
    ]


def test_grade_trend_ranks_ties_equally_and_skips_inactive_months(answer):
    rows = shipments(
        {},
        {"supplier": "Bolt"},
        {"supplier": "Cog", "status": "Pending"},
        {"ship_date": "2026-05-09", "status": "Delayed"},
    )
    assert answer("supplier_grade_trend", shipments_raw=rows) == [
        ("Acme", format_march_date(1), 1, 1, 100, "A - Excellent", None, 1),
        ("Acme", "2026-05-01", 1, 0, 0, "D - Poor", "A - Excellent", 1),
        ("Bolt", format_march_date(1), 1, 1, 100, "A - Excellent", None, 1),
        ("Cog", format_march_date(1), 1, 0, 0, "D - Poor", None, 3),
    ]


def test_freight_index_benchmarks_against_other_suppliers_on_same_route(answer):
    rows = shipments(
        {},
        {"dest_warehouse": "C"},
        {"supplier": "Bolt", "quantity_units": 20},
        {"supplier": "Cog", "dest_warehouse": "D"},
    )
    assert answer("supplier_freight_index", shipments_raw=rows) == [
        ("Acme", 2, 1, 100, 50, 2),
        ("Bolt", 1, 1, 100, 200, 0.5),
        ("Cog", 1, 0, None, None, None),
    ]


def test_primary_supplier_ties_break_alphabetically(answer):
    rows = shipments({"supplier": "Bolt"}, {"status": "Delayed"}, {"supplier": None})
    assert answer("product_sourcing_risk", shipments_raw=rows) == [
        ("007", 20, 2, "Acme", 0.5, 0.5, "D - Poor")
    ]


def test_transition_duration_is_measured_between_status_start_times(answer):
    status_by_day = {1: "Pending", 2: "Pending", 3: "lost", 4: "Delivered"}
    rows = [
        {"extracted_at": format_march_date(day), "status": status}
        for day, status in status_by_day.items()
    ]
    assert answer("shipment_status_transitions", shipments_raw=rows[::-1]) == [
        ("Acme", "Pending", "Delivered", 1, 72, 72)
    ]


def test_in_transit_period_excludes_expected_delivery_date(answer):
    rows = shipments(
        {},
        {"ship_date": format_march_date(3), "quantity_units": -3},
        {"ship_date": format_march_date(4)},
    )
    assert answer("daily_units_in_transit", shipments_raw=rows) == [
        ("B", format_march_date(1), 1, 10),
        ("B", format_march_date(3), 2, 7),
    ]


def test_kpi_cube_distinguishes_null_region_from_grand_total(answer):
    rows = shipments(
        {}, {"origin_warehouse": "X", "status": "Delayed", "freight_cost_usd": None}
    )
    cube = answer(
        "shipment_kpi_cube", shipments_raw=rows, known_warehouses=WAREHOUSE_ROWS
    )
    assert len(cube) == 12
    assert [row for row in cube if row[0] in (3, 7)] == [
        (3, None, None, None, 1, 0, 1, 10, 0, 1),
        (3, "R", None, None, 1, 1, 0, 10, 100, 1),
        (7, None, None, None, 2, 1, 1, 20, 100, 1),
    ]


def test_flows_balance_and_idle_warehouses_show_zeros(answer):
    rows = shipments({}, {"status": "Pending", "quantity_units": 5})
    assert answer(
        "warehouse_flow_balance",
        shipments_raw=rows,
        inventory_raw=[{}],
        known_warehouses=WAREHOUSE_ROWS,
    ) == [
        ("A", "R", 0, 0, 15, -15, 100),
        ("B", None, 10, 5, 0, 15, 0),
        ("Idle", "R", 0, 0, 0, 0, 0),
    ]


def test_low_stock_period_starts_at_reorder_point_and_ends_above_it(answer):
    stock_by_day = {1: 50, 5: 0, 9: 51, 10: 7}
    rows = counts(
        *(
            {"snapshot_date": format_march_date(day), "stock_units": n}
            for day, n in stock_by_day.items()
        )
    )
    assert answer("low_stock_spells", inventory_raw=rows) == [
        (
            "A",
            "007",
            format_march_date(1),
            format_march_date(5),
            format_march_date(9),
            2,
            1,
            0,
        ),
        ("A", "007", format_march_date(10), format_march_date(10), None, 1, 0, 7),
    ]


def test_dispatch_joins_latest_snapshot_as_of_ship_date(answer):
    rows = shipments(
        {"ship_date": "2026-02-28"},
        {"ship_date": format_march_date(1), "quantity_units": 101},
    )
    later_snapshot = {"snapshot_date": format_march_date(2), "stock_units": "999"}
    assert answer(
        "stock_at_dispatch", shipments_raw=rows, inventory_raw=[{}, later_snapshot]
    ) == [
        (1, "A", "007", "2026-02-28", 10, None, None, None, None, None),
        (
            2,
            "A",
            "007",
            format_march_date(1),
            101,
            format_march_date(1),
            100,
            2.5,
            252.5,
            True,
        ),
    ]


def test_daily_inventory_value_forward_fills_until_next_snapshot(answer):
    rows = counts(
        {},
        {"product_code": "x", "snapshot_date": format_march_date(2)},
        {
            "snapshot_date": format_march_date(5),
            "stock_units": 4,
            "unit_cost_usd": None,
        },
    )
    assert answer("daily_inventory_value", inventory_raw=rows) == [
        ("A", format_march_date(1), 1, 1, 0, 100, 250),
        ("A", format_march_date(2), 2, 1, 0, 200, 500),
        ("A", format_march_date(5), 2, 1, 1, 104, 250),
    ]


def test_alert_is_covered_only_if_stock_plus_inbound_exceeds_reorder_point(answer):
    inventory_rows = counts(
        {"warehouse": "B", "stock_units": 40},
        {"stock_units": 0},
        {"snapshot_date": format_march_date(2)},
    )
    inbound_rows = shipments(
        {"status": "Pending"},
        {},
        {"status": "Delayed", "expected_delivery": "2026-02-28"},
    )
    assert answer("reorder_alerts", inventory_raw=inventory_rows) == [
        ("B", "007", None, "Acme", format_march_date(1), 40, 50, 10, False)
    ]
    assert answer(
        "reorder_alerts_with_inbound",
        inventory_raw=inventory_rows,
        shipments_raw=inbound_rows,
    ) == [
        ("B", "007", format_march_date(1), 40, 50, 1, 10, "2026-03-04 08:00:00", False)
    ]


def test_reorder_point_includes_lead_time_demand_and_safety_stock(answer):
    inbound = {"origin_warehouse": "B", "dest_warehouse": "A"}
    rows = shipments(
        {"ship_date": "2026-03-30", "quantity_units": 56},
        {"ship_date": "2026-03-29", "quantity_units": 999},
        {**inbound, "expected_delivery": "2026-03-05T08:00"},
        {**inbound, "expected_delivery": "2026-03-09T08:00"},
    )
    assert answer(
        "recommended_reorder_points", shipments_raw=rows, inventory_raw=[{}]
    ) == [
        (
            "A",
            "007",
            50,
            1,
            pytest.approx(55**0.5),
            4,
            pytest.approx(4 + 1.65 * 55**0.5 * 2),
        )
    ]


def test_product_counts_once_per_distinct_tag_of_its_first_record(answer):
    tables = {
        "products_raw": [
            {"categories_tags": ["tea", "tea", None], "labels_tags": ["bio"]},
            {"categories_tags": ["later"]},
            {"code": "unsold", "categories_tags": ["tea"]},
        ],
        "shipments_raw": [{}, {"status": "Delayed"}, {"product_code": "stray"}],
        "inventory_raw": [{}],
    }
    assert answer("product_tag_kpis", **tables) == [
        ("category", "tea", 2, 2, 20, 200, 250),
        ("label", "bio", 1, 2, 20, 200, 250),
    ]
    assert answer("product_overview", **tables) == [
        ("007", "Tea", "Unknown", 2, 20, 1, "2026-03-01 08:00:00", 1, 0, 100, 250, 1),
        ("unsold", "Tea", "Unknown", 0, 0, 0, None, 0, 0, 0, 0, 2),
    ]


def test_stock_is_allocated_to_latest_receipts_before_snapshot(answer):
    arrivals = [{"expected_delivery": format_march_date(day)} for day in (2, 3, 7, 9)]
    rows = shipments(*arrivals, {"dest_warehouse": "C"})
    inventory_rows = counts(
        *(
            {
                "warehouse": warehouse,
                "snapshot_date": format_march_date(9),
                "stock_units": 15,
            }
            for warehouse in "BC"
        )
    )
    assert answer(
        "stock_age_by_receipt", shipments_raw=rows, inventory_raw=inventory_rows
    ) == [
        ("B", "007", 2, "Acme", format_march_date(3), 5, 6),
        ("B", "007", 3, "Acme", format_march_date(7), 10, 2),
        ("C", "007", None, None, None, 5, None),
        ("C", "007", 5, "Acme", "2026-03-04 08:00:00", 10, 4),
    ]


def test_reconciliation_period_is_start_inclusive_and_end_exclusive(answer):
    inbound = {"origin_warehouse": "B", "dest_warehouse": "A", "quantity_units": 3}
    rows = shipments(
        {"ship_date": format_march_date(1)},
        {"ship_date": format_march_date(5)},
        inbound,
    )
    inventory_rows = counts(
        {}, {"snapshot_date": format_march_date(5), "stock_units": 90}
    )
    assert answer(
        "stock_movement_reconciliation",
        shipments_raw=rows,
        inventory_raw=inventory_rows,
    ) == [
        (
            "A",
            "007",
            format_march_date(1),
            format_march_date(5),
            100,
            90,
            3,
            10,
            -3,
            -7.5,
        )
    ]


def test_shipment_fact_joins_product_version_as_of_ship_date(answer):
    versions = [
        {"run_id": "20260301_000000"},
        {"run_id": "20260308_023000", "product_name": "Chai"},
    ]
    times = ["2026-01-01", "2026-03-08T02:29:59", "2026-03-08T02:30:00"]
    rows = shipments(
        *({"ship_date": time} for time in times), {"product_code": "stray"}
    )
    facts = answer(
        "build_shipment_star",
        shipments_raw=rows,
        products_raw=versions,
        known_warehouses=WAREHOUSE_ROWS,
    )
    assert [fact[6:8] for fact in facts] == [
        (1, "Tea"),
        (1, "Tea"),
        (2, "Chai"),
        (0, None),
    ]
    assert facts[0][9:] == ("Acme", False, "A", "B", "R", None)


def test_tag_kpis_and_recall_trace_handle_intermediate_overflow(answer):
    units = {"1": 9 * 10**18, "2": 9 * 10**18, "3": -9 * 10**18}
    products = [{"code": code, "labels_tags": ["organic"]} for code in units]
    rows = shipments(
        *({"product_code": code, "quantity_units": n} for code, n in units.items())
    )
    assert answer("product_tag_kpis", products_raw=products, shipments_raw=rows) == [
        ("label", "organic", 3, 3, 9 * 10**18, 300.0, 0.0)
    ]
    second_leg = {"origin_warehouse": "B", "dest_warehouse": "C"}
    second_leg |= {
        "ship_date": format_march_date(5),
        "expected_delivery": format_march_date(6),
    }
    rows = shipments({}, *({**second_leg, "quantity_units": n} for n in units.values()))
    assert answer("recall_trace", shipments_raw=rows) == [
        ("007", "B", "2026-03-04 08:00:00", 1, 10),
        ("007", "C", format_march_date(6), 3, 9 * 10**18),
    ]


@pytest.mark.parametrize(("others", "frequent"), [(398, [("007", 2, 400)]), (399, [])])
def test_frequent_products_require_at_least_one_in_200_non_null_codes(
    answer, others, frequent
):
    codes = ["007", "007", None, *(f"rare {index}" for index in range(others))]
    rows = shipments(*({"product_code": code} for code in codes))
    assert answer("approx_frequent_products", shipments_raw=rows) == frequent
