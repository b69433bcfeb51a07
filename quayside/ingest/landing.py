"""Read landing files, each of which contains one JSON array of records.

The functions take a DataFrame with one row per file: ``file_id`` (the file order within a
snapshot), ``snapshot_name``, ``modified_at`` and ``file_text``. A file that is not exactly one
well-formed array of objects yields no records and does not fail the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.concurrency import map_concurrently
from quayside.functions import strict_json
from quayside.functions.exact import sum_or_zero
from quayside.functions.nulls import fill_null, present
from quayside.ingest.bronze import BronzeBatch, input_position
from quayside.operators.frames import union_all
from quayside.operators.ordered import ordered_groups, total
from quayside.run import RUN_ID_PATTERN
from quayside.schemas import ENTITIES, Entity
from quayside.sources.workspace import materialize

_VERSIONED_NAME = rf"(?s)\A(.*)_({RUN_ID_PATTERN})\z"
_SNAPSHOT_IN_PATH = rf"([^/]*_{RUN_ID_PATTERN})(?:/[^/]*)?\.json\z"


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``<snapshot>.json`` or ``<snapshot>/<part>.json`` as one row, numbered by path."""
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.json")
        .load(folder)
    )
    file_ids = ordered_groups(files.select("path"), [], ["path"]).preceding(
        file_id=total(F.lit(1))
    )
    modified_at_utc = F.convert_timezone(None, F.lit("UTC"), "modificationTime")
    # Derive the name from file metadata so that filtering on it prunes other snapshots' files.
    file_details = files.select(
        "path",
        F.regexp_extract("_metadata.file_path", _SNAPSHOT_IN_PATH, 1).alias(
            "snapshot_name"
        ),
        modified_at_utc.alias("modified_at"),
        F.col("content").cast("string").alias("file_text"),
    )
    return file_details.join(materialize(file_ids.rows()), "path").select(
        "file_id", "snapshot_name", "modified_at", "file_text"
    )


def is_snapshot_of(entity: Entity) -> Column:
    """Return whether a file belongs to a snapshot of ``entity``."""
    return F.col("snapshot_name").startswith(entity.snapshot_prefix)


def entity_name() -> Column:
    """Return the entity name for a file's snapshot, or null if no entity matches."""
    return F.coalesce(
        *(F.when(is_snapshot_of(entity), entity.name) for entity in ENTITIES)
    )


def get_latest_snapshots(files: DataFrame) -> DataFrame:
    """Return the highest-version snapshot for each prefix, regardless of modification time."""
    name = F.col("snapshot_name")
    snapshots = (
        files.where(name.rlike(_VERSIONED_NAME))
        .groupBy(name)
        .agg(
            F.regexp_extract(name, _VERSIONED_NAME, 2).alias("version"),
            F.count("*").alias("files"),
            sum_or_zero(F.length("file_text")).alias("total_chars"),
            F.max("modified_at").alias("last_modified_at"),
        )
    )
    return (
        snapshots.groupBy(F.regexp_extract(name, _VERSIONED_NAME, 1).alias("prefix"))
        .agg(
            F.max_by(F.struct(*snapshots.columns), "version").alias("newest"),
            (F.count("*") - 1).alias("older_versions"),
        )
        .select("prefix", "newest.*", "older_versions")
    )


def classify_files(files: DataFrame) -> DataFrame:
    """Classify each file as ``ok``, ``empty``, ``bad`` or ``missing``, and report its size."""
    file_sizes = files.withColumns(
        {"size": _record_count(), "chars": F.length("file_text")}
    )
    return _states(file_sizes)


def get_unreadable_files(files: DataFrame) -> DataFrame:
    """Return the ``bad`` and ``missing`` files, unmodified."""
    return files.where(_record_count().isNull())


def is_unreadable() -> Column:
    """Return whether ``file_state`` indicates that the file's records could not be read."""
    return F.col("file_state").isin("bad", "missing")


def read_records(files: DataFrame, entity: Entity) -> DataFrame:
    """Parse an entity's files into raw records, with their source file and position (``item_no``).

    Missing fields are null and unknown fields are ignored.
    """
    items = F.posexplode(_parse_json_records(entity)).alias("index", "record")
    exploded = files.where(is_snapshot_of(entity)).select(
        "file_id", "snapshot_name", items
    )
    return _fields(exploded, entity)


def _states(file_sizes: DataFrame) -> DataFrame:
    size, chars = F.col("size"), F.col("chars")
    state = (
        F.when(chars.isNull(), "missing")
        .when(size.isNull(), "bad")
        .when(size == 0, "empty")
    )
    return file_sizes.select(
        "file_id",
        "snapshot_name",
        state.otherwise("ok").alias("file_state"),
        fill_null(size, 0).cast("bigint").alias("records"),
        fill_null(chars, 0).cast("bigint").alias("chars"),
    )


def _parse_json_records(entity: Entity) -> Column:
    text = strict_json.wrap_bracketed_strings(F.col("file_text"), entity.list_fields)
    text = strict_json.quote_numbers(text, entity.number_fields)
    return strict_json.parse_object_array(
        text, strict_json.string_struct_ddl(entity.fields)
    )


def _fields(exploded: DataFrame, entity: Entity) -> DataFrame:
    record = F.col("record")
    return exploded.select(
        "file_id",
        (F.col("index") + 1).alias("item_no"),
        "snapshot_name",
        *(record[name].alias(name) for name in entity.text_fields),
        *(
            strict_json.parse_string_list(record[name]).alias(name)
            for name in entity.list_fields
        ),
    )


def _to_raw_table(records: DataFrame, entity: Entity) -> DataFrame:
    return records.select(
        input_position("file_id", "item_no").alias("record_no"),
        F.substr("snapshot_name", F.lit(len(entity.snapshot_prefix) + 1)).alias(
            "run_id"
        ),
        *entity.fields,
    )


def _record_count() -> Column:
    return F.array_size(strict_json.parse_object_array(F.col("file_text"), "struct<>"))


class LandedFiles:
    """A refresh source backed by landing files."""

    def __init__(self, files: DataFrame) -> None:
        self.files = files

    def latest_names(self, entity: Entity, count: int = 1) -> list[str]:
        """Return up to ``count`` of an entity's latest snapshot names, in descending order."""
        names = (
            self.files.where(is_snapshot_of(entity)).select("snapshot_name").distinct()
        )
        return [name for (name,) in names.orderBy(F.desc("snapshot_name")).take(count)]

    def records(self, entity: Entity, snapshot_name: str | None) -> DataFrame:
        """Return a snapshot in the entity's raw table schema, or no rows if the name is None."""
        files = self.files.where(F.col("snapshot_name") == snapshot_name)
        return _to_raw_table(read_records(files, entity), entity)

    def latest(self) -> dict[Entity, str]:
        """Return the latest snapshot name for each entity that has a snapshot."""
        name_cols = (
            F.when(is_snapshot_of(entity), F.col("snapshot_name"))
            for entity in ENTITIES
        )
        names = self.files.agg(*map(F.max, name_cols)).first()
        return {entity: name for entity, name in zip(ENTITIES, names) if name}

    def load(self, snapshots: Mapping[Entity, str]) -> BronzeBatch:
        """Load the records and file states of the given snapshots, parsing each file only once."""
        parsed = [self.parsed(entity, name) for entity, name in snapshots.items()]
        materialized = dict(
            zip(
                snapshots,
                map_concurrently(self.files.sparkSession, materialize, parsed),
            )
        )
        records = {
            entity: _to_raw_table(_fields(df.where(present("index")), entity), entity)
            for entity, df in materialized.items()
        }
        states = (
            _states(df.where(fill_null("index", 0) == 0))
            for df in materialized.values()
        )
        return BronzeBatch(records, union_all(states))

    def parsed(self, entity: Entity, snapshot_name: str) -> DataFrame:
        """Parse a snapshot into one row per record, with its file's record and character counts.

        A file with no records still produces one row.
        """
        files = self.files.where(F.col("snapshot_name") == snapshot_name)
        parsed_files = files.withColumn("objects", _parse_json_records(entity)).select(
            "file_id",
            "snapshot_name",
            F.length("file_text").alias("chars"),
            F.array_size("objects").alias("size"),
            "objects",
        )
        items = F.posexplode_outer("objects").alias("index", "record")
        return parsed_files.select("file_id", "snapshot_name", "chars", "size", items)
