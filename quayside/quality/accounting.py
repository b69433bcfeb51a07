"""Row count reconciliation across layers, with reports on late-arriving and duplicate records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.exact import half_away, half_even, percentage
from quayside.functions.nulls import fill_null
from quayside.functions.parsing import parse_timestamp
from quayside.functions.times import elapsed_days
from quayside.layers import silver
from quayside.layers.staging import STAGING_VIEWS, STG_SHIPMENTS
from quayside.operators.frames import literal_columns
from quayside.schemas import Entity

_RUN_ID_PARTS_PATTERN = r"\A(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\z"


def cleaning_row_counts(entity: Entity, raw_df: DataFrame) -> DataFrame:
    """Return the input, removed, silver and staging row counts for each run."""
    view = next((view for view in STAGING_VIEWS if view.entity == entity), None)
    silver_counts = (
        silver.CLEANERS[entity](raw_df)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("kept"),
            F.count_if(view.passes() if view else F.lit(False)).alias("staged"),
        )
    )
    rows_out = fill_null("kept", 0)
    return (
        raw_df.groupBy("run_id")
        .agg(F.count("*").alias("rows_in"))
        .join(silver_counts, "run_id", "left")
        .select(
            *literal_columns(entity=entity.name),
            "run_id",
            "rows_in",
            (F.col("rows_in") - rows_out).alias("rows_removed"),
            rows_out.alias("rows_out"),
            (fill_null("staged", 0) if view else F.lit(None))
            .cast("bigint")
            .alias("rows_staged"),
        )
    )


def landing_delays(entity: Entity, raw_df: DataFrame) -> DataFrame:
    """Count an entity's records by ingestion lag, in whole days from extraction to run start.

    This shows how long late-arriving data can still change a day's metrics. Records extracted
    during their run have zero lag. ``timing`` is ``on_time``, ``late``, ``unreadable`` if either
    timestamp cannot be parsed, or ``impossible`` if the extraction is dated more than a day
    after the run's start; ``days_late`` is null for the last two.
    """
    run_start = F.regexp_replace("run_id", _RUN_ID_PARTS_PATTERN, "$1-$2-$3T$4:$5:$6")
    lag_days = elapsed_days(
        parse_timestamp(F.col("extracted_at")), parse_timestamp(run_start)
    )
    lag_counts = raw_df.groupBy(lag_days.alias("days"), "run_id").count()
    days = F.col("days")
    timing = (
        F.when(days > 0, "late")
        .when(days >= -1, "on_time")
        .when(days < -1, "impossible")
    )
    days_late = F.when(days >= -1, F.greatest(days, F.lit(0))).alias("days_late")
    return lag_counts.groupBy(
        *literal_columns(entity=entity.name),
        timing.otherwise("unreadable").alias("timing"),
        days_late,
    ).agg(F.sum("count").alias("records"), F.max("run_id").alias("last_run_id"))


def supplier_count_reconciliation(raw_shipments: DataFrame) -> DataFrame:
    """Reconcile each supplier's shipment count across raw data, scorecard, gold and staging.

    ``rate_gap_pct`` is the gold delivery rate minus the scorecard delivery rate.
    """

    def count_valid_shipments(condition: Column) -> Column:
        return F.count_if(~silver.is_self_shipment() & condition)

    counts = (
        silver.standardize_shipments(raw_shipments)
        .groupBy("supplier")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(silver.is_self_shipment()).alias("self_shipments"),
            count_valid_shipments(F.lit(True)).alias("scorecard_shipments"),
            count_valid_shipments(F.col("shipment_id").isNotNull()).alias(
                "performance_shipments"
            ),
            count_valid_shipments(STG_SHIPMENTS.passes()).alias("staged_shipments"),
            count_valid_shipments(F.col("status") == silver.DELIVERED).alias(
                "delivered"
            ),
        )
    )
    gold_rate = percentage(
        F.col("delivered"), F.col("performance_shipments"), half_even
    )
    scorecard_rate = percentage(
        F.col("delivered"), F.col("scorecard_shipments"), half_away
    )
    rate_gap = F.round(gold_rate - scorecard_rate, 1)
    return counts.withColumn("rate_gap_pct", rate_gap).drop("delivered")


def find_duplicate_conflicts(stock_counts: DataFrame) -> DataFrame:
    """Find duplicate keys in standardized stock counts and summarize their conflicting values.

    Records are first grouped by key and values. Every record outside the retained record's
    group is then a conflict, which avoids both a join and a window.
    """
    value_columns = ("stock_units", "reorder_point", "unit_cost_usd", "needs_reorder")
    variants = stock_counts.groupBy(*silver.COUNT_KEY, *value_columns).agg(
        F.count("*").alias("copies"), F.min("record_no").alias("record_no")
    )
    key_stats = variants.groupBy(*silver.COUNT_KEY).agg(
        F.min("record_no").alias("kept_record_no"),
        F.sum("copies").alias("records"),
        F.min_by("stock_units", "record_no").alias("kept_stock_units"),
        F.min("stock_units").alias("min_stock_units"),
        F.max("stock_units").alias("max_stock_units"),
        (F.sum("copies") - F.min_by("copies", "record_no")).alias(
            "conflicting_records"
        ),
        (F.min("needs_reorder") != F.max("needs_reorder")).alias("flag_in_doubt"),
    )
    other_columns = [name for name in key_stats.columns if name != "kept_record_no"]
    return key_stats.where(F.col("records") > 1).select(
        "kept_record_no", *other_columns
    )
