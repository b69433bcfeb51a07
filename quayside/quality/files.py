"""Data quality checks on landed JSON files, run before cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import strict_json
from quayside.functions.nulls import fill_null
from quayside.ingest.landing import entity_name, classify_files, is_unreadable
from quayside.operators.skew import lookup_join
from quayside.sources.workspace import checkpoint

# Maps each output count column to the JSON types it covers.
_JSON_TYPES_BY_COUNT_COLUMN = {
    "null_count": ("null",),
    "string_count": ("string",),
    "number_count": ("number",),
    "array_count": ("array",),
    "other_count": ("boolean", "object"),
}


def file_audit(files: DataFrame) -> DataFrame:
    """Return each file's state and whether its snapshot has records and no unreadable files."""
    file_states = checkpoint(classify_files(files))
    is_usable = F.bool_or(F.col("file_state") == "ok") & ~F.bool_or(is_unreadable())
    snapshots = file_states.groupBy("snapshot_name").agg(
        is_usable.alias("snapshot_usable")
    )
    return lookup_join(file_states, snapshots, ["snapshot_name"])


def schema_drift(files: DataFrame) -> DataFrame:
    """Count how often each field of an entity is absent or has each JSON type, per snapshot."""
    counts = checkpoint(_count_fields(files))
    field = F.col("field")
    record_counts = counts.where(field.isNull()).select(
        "entity", "snapshot_name", F.col("present").alias("records")
    )
    field_counts = counts.where(field.isNotNull())
    return (
        record_counts.join(field_counts.select("entity", "field").distinct(), "entity")
        .join(field_counts.drop("entity"), ["snapshot_name", "field"], "left")
        .select(
            "snapshot_name",
            "field",
            "entity",
            "records",
            (F.col("records") - fill_null("present", 0)).alias("absent_count"),
            *(fill_null(name, 0).alias(name) for name in _JSON_TYPES_BY_COUNT_COLUMN),
        )
    )


def _count_fields(files: DataFrame) -> DataFrame:
    """Count values per snapshot and field. The row with a null field holds the record count."""
    marked_json = strict_json.mark_strings(F.col("file_text"))
    records = F.explode(
        strict_json.parse_object_array(marked_json, "map<string,string>")
    )
    entries = F.array_append(_deduplicate_fields(F.col("record")), F.lit(None))
    field = F.substr(F.col("member.key"), F.lit(len(strict_json.STRING_MARKER) + 1))
    json_type = strict_json.json_type_of(F.col("member.value"))
    return (
        files.where(entity_name().isNotNull())
        .select("snapshot_name", records.alias("record"))
        .select("snapshot_name", F.explode(entries).alias("member"))
        .groupBy("snapshot_name", field.alias("field"))
        .agg(
            entity_name().alias("entity"),
            F.count("*").alias("present"),
            *(
                F.count_if(json_type.isin(*types)).alias(name)
                for name, types in _JSON_TYPES_BY_COUNT_COLUMN.items()
            ),
        )
    )


def _deduplicate_fields(record: Column) -> Column:
    """Return the last map entry for each key, since ``from_json`` preserves duplicate keys."""
    keys = F.map_keys(record)
    entries = F.map_entries(record)
    deduplicated = F.filter(
        F.reverse(entries),
        lambda entry, index: F.array_position(F.reverse(keys), entry["key"])
        == index + 1,
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        deduplicated
    )
