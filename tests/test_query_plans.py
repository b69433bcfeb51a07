"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from quayside.analytics.queries import product_tag_kpis, top_routes
from quayside.analytics.shipments import consolidation_groups, kpi_cube
from quayside.dataset import Dataset
from quayside.ingest import landing, responses
from quayside.layers import gold
from quayside.layers.silver import clean_shipments
from quayside.operators.skew import lookup_join
from quayside.schemas import SHIPMENTS
from tests.records import create_raw_shipments_df
from tests.support import values


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_shipments_uses_no_shuffle_or_python_udf(spark, sample_dir):
    assert not re.search(
        "Exchange|Python", get_executed_plan(Dataset(spark, sample_dir).shipments())
    )


def test_duplicates_are_dropped_before_shuffle(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    for load_table in (
        dataset.products,
        dataset.inventory,
        dataset.current_shipments,
        dataset.current_stock,
    ):
        _, before_shuffle = get_executed_plan(load_table()).split("Exchange")
        assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)


def test_join_on_product_code_reuses_deduplication_shuffle(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    products_df = Dataset(session, sample_dir).products()
    assert (
        get_executed_plan(products_df.groupBy("product_code").count()).count("Exchange")
        == 1
    )
    # One shuffle each for products, shipments and tags, and two for the current stock.
    assert (
        get_executed_plan(product_tag_kpis(session, sample_dir)).count("Exchange") == 5
    )


def test_gold_prunes_columns_and_aggregates_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        gold.supplier_performance(Dataset(spark, sample_dir).shipments())
    )
    _, before_shuffle = plan.split("Exchange")
    assert "partial_count" in before_shuffle
    assert "product_name" not in plan and "extracted_at" not in plan


def test_all_route_rankings_share_one_scan(spark, sample_dir):
    plan = get_executed_plan(top_routes(spark, sample_dir))
    assert plan.count("FileScan") == 1 and "SinglePartition" not in plan


def test_snapshot_filter_is_pushed_down_and_json_is_parsed_once(
    spark, sample_dir, capsys
):
    source = landing.LandedFiles(Dataset(spark, sample_dir).table("bronze_files"))
    records_df = source.records(SHIPMENTS, "shipments_raw_1")
    records_df.explain("formatted")
    assert "EqualTo(snapshot_name,shipments_raw_1)" in capsys.readouterr().out
    assert get_executed_plan(records_df).count("from_json") == 1


def test_refresh_parses_each_file_once_for_status_and_records(spark, sample_dir):
    source = landing.LandedFiles(Dataset(spark, sample_dir).table("bronze_files"))
    snapshot_name = source.latest()[SHIPMENTS]
    assert (
        get_executed_plan(source.parsed(SHIPMENTS, snapshot_name)).count("from_json")
        == 1
    )
    records_by_entity, files_df = source.load({SHIPMENTS: snapshot_name})
    assert "from_json" not in get_executed_plan(
        records_by_entity[SHIPMENTS]
    ) + get_executed_plan(files_df)


def test_filters_do_not_reparse_response_json(spark, sample_dir):
    parsed_df = responses.parse_responses(
        Dataset(spark, sample_dir).table("search_responses")
    )
    assert not re.search(
        r"Filter .*from_json",
        get_executed_plan(responses.get_valid_products(parsed_df)),
    )


def test_lookup_join_uses_skew_join_when_too_large_to_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    skewed_df = session.range(200_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(5000))
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    total_df = joined_df.agg(F.sum(F.col("count") + F.col("id")))
    total_df.collect()
    assert "skew=true" in get_executed_plan(total_df)


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("lanes", [60, 240])
def test_consolidation_groups_per_task_stay_bounded_as_input_grows(spark, lanes):
    rows = [{"supplier": f"S{i}"} for i in range(lanes)] * 2
    groups_df = consolidation_groups(
        clean_shipments(create_raw_shipments_df(spark, *rows))
    )
    results = values(
        groups_df.withColumn("task", F.spark_partition_id()), "task", "shipments"
    )
    partition_ids, group_sizes = zip(*results)
    assert group_sizes == (2,) * lanes
    assert max(map(partition_ids.count, partition_ids)) <= 20


@pytest.mark.usefixtures("tiny_tasks")
def test_cube_repartitions_before_expansion_and_shuffles_only_aggregated_cells(spark):
    rows = [
        {"supplier": f"S{i}", "category": category}
        for i in range(240)
        for category in "ab"
    ]
    warehouses_df = spark.createDataFrame([("A", "R")], ["warehouse", "region_code"])
    cube_df = kpi_cube(
        clean_shipments(create_raw_shipments_df(spark, *rows)), warehouses_df
    )
    after_expand, before_expand = re.split(
        "Generate|Expand", get_executed_plan(cube_df)
    )
    assert not re.search("Exchange .*supplier", after_expand)
    assert (
        int(re.search(r"hashpartitioning\(supplier#\d+, (\d+)\)", before_expand)[1])
        >= 40
    )
    results = values(cube_df, "category", "shipment_rows", "suppliers")
    assert len(results) == 12
    assert set(results) == {("a", 240, 240), ("b", 240, 240), (None, 480, 240)}
