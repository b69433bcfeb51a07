"""Test audits and ingestion reports on small synthetic inputs with hand-computed results."""

import json

from tests.records import RUN_ID, build_landed_file_row


def body(*codes):
    return json.dumps(
        {"products": [{"code": code, "product_name": "Tea"} for code in codes]}
    )


def test_landing_delays_use_whole_days_and_flag_invalid_timestamps(answer):
    times = [
        "2026-03-01T23:30",
        "2026-02-28T23:00:01",
        "2026-02-28T23:00",
        "2099-01-01",
        "soon",
    ]
    assert answer(
        "landing_delays", shipments_raw=[{"extracted_at": time} for time in times]
    ) == [
        ("shipments", "impossible", None, 1, RUN_ID),
        ("shipments", "late", 1, 1, RUN_ID),
        ("shipments", "on_time", 0, 2, RUN_ID),
        ("shipments", "unreadable", None, 1, RUN_ID),
    ]


def test_supplier_names_within_edit_distance_two_map_to_canonical_name(answer):
    tables = {
        "shipments_raw": [
            {},
            {"supplier": " AKMEE", "status": "Delayed"},
            {"supplier": "Acorn"},
        ],
        "known_suppliers": [{"supplier": "Acme"}],
    }
    assert answer("supplier_name_matches", **tables) == [
        (" AKMEE", 1, "Acme", 2),
        ("Acorn", 1, None, None),
    ]
    assert answer("merged_supplier_scorecard", **tables) == [
        ("Acme", "C - Average", 2, 20, 1, 1, 50, 50, 3, 100, 200),
        ("Acorn", "A - Excellent", 1, 10, 1, 0, 100, 0, 3, 100, 100),
    ]


def test_page_counts_as_failed_only_if_all_attempts_fail(answer):
    responses = [
        {"http_status": 503},
        {"body": body("1", "")},
        {"page": 2, "body": "<html>"},
    ]
    categories = [{"category": name, "category_tag": name} for name in ("jams", "teas")]
    report = answer(
        "fetch_outcome_report", search_responses=responses, fetch_categories=categories
    )
    assert report == [
        (RUN_ID, "jams", 0, 0, 0, 0, 0, 0),
        (RUN_ID, "teas", 3, 1, 1, 1, 2, 1),
    ]


def test_invalid_products_count_toward_category_limit_of_fifty(answer):
    responses = [
        {"page": 2, "body": body("50th", "51st")},
        {"body": body("1st", *[None] * 48)},
    ]
    assert answer("first_products_per_category", search_responses=responses) == [
        (RUN_ID, "teas", 1, 2, "1st", "Tea"),
        (RUN_ID, "teas", 50, 1, "50th", "Tea"),
    ]


def test_change_history_versions_reverted_names_and_ignores_whitespace_padding(answer):
    names = [
        ("1", "Tea"),
        ("2", " Tea "),
        ("3", "Chai"),
        ("3", "ignored"),
        ("5", "Tea"),
    ]
    products = [{"run_id": run_id, "product_name": name} for run_id, name in names]
    history = answer("product_change_history", products_raw=products)
    assert [(*row[1:3], *row[6:]) for row in history] == [
        (1, "Tea", "1", "3", False),
        (2, "Chai", "3", "5", False),
        (3, "Tea", "5", None, True),
    ]


def test_catalog_diff_compares_latest_two_snapshots_by_field(answer):
    files = [
        build_landed_file_row("products_raw", "1", {"code": "ancient"}),
        build_landed_file_row(
            "products_raw",
            "2",
            {"labels_tags": ["a", "b"]},
            {"code": "gone"},
            {"code": "same"},
        ),
        build_landed_file_row(
            "products_raw", "3", {"labels_tags": ["b", "a"], "product_name": "TEA"}
        ),
        build_landed_file_row("products_raw", "3", {"code": "new"}, {"code": "same"}),
    ]
    assert answer("catalog_snapshot_diff", bronze_files=files) == [
        ("007", "changed", "product_name,labels_tags", "Tea", "TEA"),
        ("gone", "removed", "", "Tea", None),
        ("new", "added", "", None, "Tea"),
    ]


def test_deduplication_drops_record_from_later_run(answer):
    assert answer(
        "cleaning_row_counts",
        products_raw=[{"run_id": "1"}, {"run_id": "2"}],
        shipments_raw=[{}, {"dest_warehouse": "A"}, {"freight_cost_usd": "0"}],
        inventory_raw=[{}, {}, {"product_code": None}],
    ) == [
        ("inventory", RUN_ID, 3, 1, 2, 1),
        ("products", "1", 1, 0, 1, None),
        ("products", "2", 1, 1, 0, None),
        ("shipments", RUN_ID, 3, 1, 2, 1),
    ]


def test_unreadable_file_invalidates_its_snapshot(answer):
    file_contents = [
        ("a", "[{}]"),
        ("a", " []"),
        ("b", "[{}]"),
        ("b", "[{}]x"),
        ("c", None),
    ]
    files = [{"snapshot_name": name, "file_text": text} for name, text in file_contents]
    assert answer("bronze_file_audit", bronze_files=files) == [
        (1, "a", "ok", 1, 4, True),
        (2, "a", "empty", 0, 3, True),
        (3, "b", "ok", 1, 4, False),
        (4, "b", "bad", 0, 5, False),
        (5, "c", "missing", 0, 0, False),
    ]


def test_column_profile_uses_raw_values(answer):
    products = [{"brands": brand} for brand in ("b", "b", "a🙂", "a🙂", "\t", None)]
    profile = answer("raw_column_profile", products_raw=products)
    assert ("products_raw", "brands", 6, 1, 1, 3, 2, "a🙂", 2) in profile


def test_coercion_losses_include_only_unparseable_values(answer):
    shipment_rows = [
        {"quantity_units": text} for text in ("12.7", None, "1,200", "1,200")
    ]
    inventory_rows = [{"unit_cost_usd": "NaN"}]
    assert answer(
        "coercion_losses", shipments_raw=shipment_rows, inventory_raw=inventory_rows
    ) == [
        ("inventory_raw", "unit_cost_usd", "NaN", 1, 1, "null"),
        ("shipments_raw", "quantity_units", "1,200", 2, 3, "zero"),
    ]


def test_quarantined_record_lists_all_validation_failures(answer):
    rows = [
        {},
        {"dest_warehouse": "A", "ship_date": "soon"},
        {"shipment_id": None, "status": "delivered"},
        {"expected_delivery": "2026-03-01T07:59"},
    ]
    assert [
        (row[0], *row[4:]) for row in answer("shipment_quarantine", shipments_raw=rows)
    ] == [
        (2, "self_shipment,bad_date", "bronze"),
        (3, "missing_id,bad_status", "silver"),
        (4, "negative_transit", "staging"),
    ]


def test_inventory_duplicates_conflict_only_when_values_differ(answer):
    rows = [
        {},
        {"snapshot_date": "2026-03-01T00:00"},
        {"stock_units": "50"},
        {"warehouse": "B"},
    ]
    assert answer("inventory_duplicate_conflicts", inventory_raw=rows) == [
        (1, "A", "007", "2026-03-01", 3, 100, 50, 100, 1, True)
    ]


def test_each_staging_test_counts_its_failing_rows(answer):
    assert answer(
        "staging_model_tests",
        shipments_raw=[
            {},
            {"ship_date": None},
            {"shipment_id": None, "status": "lost"},
        ],
        inventory_raw=[{}, {"snapshot_date": "2026-03-01T12:00", "stock_units": "-1"}],
        known_suppliers=[{"supplier": "Acme"}],
        known_warehouses=[{"warehouse": "A", "region_code": "R"}],
    ) == [
        ("inventory_key_unique", 2, 2, False),
        ("inventory_stock_not_negative", 2, 1, False),
        ("inventory_warehouse_listed", 2, 0, True),
        ("shipment_dates_present", 2, 1, False),
        ("shipment_id_unique", 2, 2, False),
        ("shipment_status_known", 2, 0, True),
        ("shipment_supplier_listed", 2, 0, True),
        ("shipment_transit_not_negative", 2, 0, True),
        ("shipment_warehouses_listed", 2, 2, False),
    ]


def test_supplier_reconciliation_reports_shipment_count_per_table(answer):
    rows = [
        {},
        {"dest_warehouse": "A"},
        {"shipment_id": None},
        {"freight_cost_usd": None},
    ]
    assert answer("supplier_count_reconciliation", shipments_raw=rows) == [
        ("Acme", 4, 1, 3, 2, 1, 50)
    ]


def test_orphan_code_maps_to_most_frequent_code_with_same_normalized_form(answer):
    assert answer(
        "orphan_product_codes",
        products_raw=[{}, {"code": "07"}, {"code": "07"}, {"code": "0"}],
        shipments_raw=[{}, {"product_code": " 7"}],
        inventory_raw=[{"product_code": ""}],
    ) == [("", 0, 1, None), (" 7", 1, 0, "07")]


def test_product_identity_groups_include_transitive_matches(answer):
    shared_attributes = {"brands": "Leaf", "quantity": "1 kg"}
    products = [
        {},
        {"code": "7", **shared_attributes},
        {"code": "8", "product_name": "TEA ", **shared_attributes},
        {"code": "9"},
    ]
    assert answer("product_identity_groups", products_raw=products) == [
        ("007", "007", 3),
        ("7", "007", 3),
        ("8", "007", 3),
        ("9", "9", 1),
    ]
