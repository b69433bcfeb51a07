"""Column profiling for the raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.exact import sum_or_zero
from quayside.functions.nulls import fill_null
from quayside.functions.text import strip
from quayside.layers.silver import Coercion
from quayside.operators.frames import literal_columns, union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return null, blank and distinct counts, max length and mode for every string column.

    Rows are pre-aggregated by value, so all metrics share one scan and one large shuffle.
    """
    value, frequency = F.col("value"), F.col("rows")
    non_null_frequency = F.when(value.isNotNull(), frequency)
    top_value = F.min_by(value, F.when(value.isNotNull(), F.struct(-frequency, value)))
    return (
        union_all(_unpivot_table(name, df) for name, df in tables.items())
        .groupBy("table_name", "column_name", "value")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            sum_or_zero(F.when(value.isNull(), frequency)).alias("null_count"),
            sum_or_zero(F.when(strip(value) == "", frequency)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).cast("bigint").alias("max_chars"),
            top_value.alias("top_value"),
            fill_null(F.max(non_null_frequency), 0).alias("top_count"),
        )
    )


def coercion_losses(
    table_name: str, raw_df: DataFrame, coercions: Mapping[str, Coercion]
) -> DataFrame:
    """Return the raw values that fail type coercion, with their frequency and fallback value."""
    parse_failures = [
        F.when(
            F.col(name).isNotNull() & coercion.parse(F.col(name)).isNull(),
            F.struct(
                *literal_columns(
                    column_name=name, became="zero" if coercion.zero_fill else "null"
                ),
                F.col(name).alias("raw_value"),
            ),
        )
        for name, coercion in coercions.items()
    ]
    return (
        raw_df.select("record_no", F.inline(F.array(*parse_failures)))
        .where(F.col("column_name").isNotNull())
        .groupBy("column_name", "raw_value", "became")
        .agg(
            F.count("*").alias("occurrences"),
            F.min("record_no").alias("first_record_no"),
        )
        .select(
            *literal_columns(table_name=table_name),
            "column_name",
            "raw_value",
            "occurrences",
            "first_record_no",
            "became",
        )
    )


def _unpivot_table(table_name: str, df: DataFrame) -> DataFrame:
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    unpivoted_df = df.unpivot([], string_columns, "column_name", "value").withColumn(
        "rows", F.lit(1)
    )
    # Add zero-count placeholder rows so the columns of an empty table still appear in the profile.
    placeholder_df = df.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(string_columns)).alias("column_name"), *literal_columns(rows=0)
    )
    return union_all([unpivoted_df, placeholder_df]).withColumn(
        "table_name", F.lit(table_name)
    )
