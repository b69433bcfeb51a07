"""Sketch estimates stay within their error bounds of the exact values."""

import itertools
import math
from collections import defaultdict

import pytest

from quayside.analytics import queries, sketches
from tests.support import fetch_sql_rows, values


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def busy_route(spark):
    """Return shipments with cardinality far above sketch capacity; only the empty product code is frequent."""
    return spark.range(1, 200_001, numPartitions=5).selectExpr(
        "'A' AS origin_warehouse",
        "'B' AS dest_warehouse",
        "TIMESTAMP_NTZ '2026-03-01' AS ship_date",
        "IF(id % 200 = 0, '', string(id)) AS product_code",
        "double(id) AS freight_cost_usd",
        "id AS transit_days",
    )


def test_approx_distinct_skus_and_subtotals_are_within_error_bounds(spark, data_dir):
    codes_by_group = defaultdict(list)
    for row in fetch_sql_rows("clean_shipments", data_dir):
        if row["product_code"] is not None and row["ship_date"]:
            month = row["ship_date"].date().replace(day=1)
            for group in itertools.product(
                [row["origin_warehouse"], None], [month, None]
            ):
                codes_by_group[group].append(row["product_code"])
    estimates = values(queries.approx_distinct_skus(spark, data_dir))
    assert len(estimates) == len(codes_by_group)
    for origin, month, row_count, estimate in estimates:
        exact_count = len(set(codes_by_group[origin, month]))
        assert row_count == len(codes_by_group[origin, month])
        assert estimate >= 1 and abs(estimate - exact_count) <= 0.05 * exact_count + 1


def test_distinct_estimate_ignores_duplicates_and_row_order(busy_route):
    input_dfs = [busy_route.coalesce(1), busy_route.union(busy_route).repartition(7)]
    result_dfs = map(sketches.distinct_skus, input_dfs)
    estimates = {
        estimate for df in result_dfs for estimate in values(df, "approx_skus")
    }
    assert list(estimates) == [pytest.approx(199_001, rel=0.03)]


def test_approx_percentiles_are_within_rank_error_bounds(spark, data_dir):
    rows_by_route = defaultdict(list)
    for row in fetch_sql_rows("clean_shipments", data_dir):
        if (row["freight_cost_usd"] or 0) > 0:
            rows_by_route[row["origin_warehouse"], row["dest_warehouse"]].append(row)
    quantile_specs = [
        *(("freight_cost_usd", quantile) for quantile in (0.5, 0.9, 0.99)),
        ("transit_days", 0.9),
    ]
    results = values(queries.approx_freight_percentiles(spark, data_dir))
    assert len(results) == len(rows_by_route)
    for origin, destination, count, *estimates in results:
        rows = rows_by_route[origin, destination]
        assert count == len(rows)
        for (column, quantile), estimate in zip(quantile_specs, estimates):
            sorted_values = sorted(
                row[column] for row in rows if row[column] is not None
            ) or [None]
            min_rank = max(math.floor((quantile - 0.005) * len(sorted_values)), 1)
            assert (
                estimate
                in sorted_values[
                    min_rank - 1 : math.ceil((quantile + 0.005) * len(sorted_values))
                ]
            )


def test_estimates_stay_accurate_beyond_sketch_capacity(busy_route):
    (percentiles,) = values(sketches.freight_percentiles(busy_route))
    assert percentiles[3:] == pytest.approx(
        [100_000, 180_000, 198_000, 180_000], abs=1000
    )
    assert values(sketches.find_frequent_products(busy_route)) == [("", 1000, 200_000)]
