"""Catalog and JDBC targets for publishing tables by schema and name."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from contextlib import closing
from typing import Protocol

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.filesystem import write_with_success_marker


class Target(Protocol):
    """Interface for a destination that stores named SQL tables."""

    def name_of(self, schema: str, table: str) -> str:
        """Return the qualified SQL name of a table."""

    def create_schema(self, schema: str) -> None:
        """Create a schema if it does not exist."""

    def replace(self, schema: str, table: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``, creating the table if it does not exist."""

    def read(self, schema: str, table: str) -> DataFrame:
        """Read a table by name."""

    def count(self, schema: str, table: str) -> DataFrame:
        """Return a single row with the table's ``row_count``, computed by the target."""


def qualified_name(*parts: str) -> str:
    """Join plain identifiers with dots, rejecting anything else to prevent SQL injection."""
    for part in parts:
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", part):
            raise ValueError(f"not a plain SQL identifier: {part!r}")
    return ".".join(parts)


class CatalogTarget:
    """A target backed by the session catalog, with data files stored under ``location``.

    If ``database`` is set, schemas are named ``<database>_<schema>`` so that several data lakes
    can share one catalog.
    """

    def __init__(
        self, spark: SparkSession, location: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.location = location
        self._prefix = f"{qualified_name(database)}_" if database else ""

    def name_of(self, schema: str, table: str) -> str:
        """Return the qualified SQL name of a table or view."""
        return qualified_name(self._prefix + schema, table)

    def create_schema(self, schema: str) -> None:
        """Create a schema if it does not exist."""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {qualified_name(self._prefix + schema)} LOCATION :path",
            args={"path": f"{self.location}/{self._prefix}{schema}"},
        )

    def replace(self, schema: str, table: str, df: DataFrame) -> None:
        """Write ``df`` to a new directory, then point the table at that location.

        Readers still see the previous data while the write is running or if it fails.
        """
        name = self.name_of(schema, table)
        path = f"{self.location}/{self._prefix}{schema}/{table}/{uuid.uuid4().hex}"
        write_with_success_marker(df, path)
        if self.spark.catalog.tableExists(name) and self._columns(name) == df.dtypes:
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION :path", args={"path": path}
            )
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self.spark.catalog.createTable(name, path, "parquet", df.schema)

    def replace_view(self, schema: str, view: str, query: str) -> None:
        """Create or replace a view."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name_of(schema, view)} AS {query}"
        )

    def read(self, schema: str, table: str) -> DataFrame:
        """Read a table or view by name."""
        return self.spark.table(self.name_of(schema, table))

    def count(self, schema: str, table: str) -> DataFrame:
        """Return a single row with the table's ``row_count``."""
        return self.read(schema, table).agg(F.count("*").alias("row_count"))

    def _columns(self, name: str) -> list[tuple[str, str]]:
        columns = self.spark.sql(f"DESCRIBE TABLE {name}").collect()
        return [(column.col_name, column.data_type) for column in columns]


class JdbcTarget:
    """A target backed by a SQL warehouse, loaded over parallel JDBC connections.

    ``options`` are Spark JDBC data source options, such as ``user``, ``password`` and
    ``batchsize``. The JDBC driver JAR must be on the classpath.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        max_connections: int = 16,
    ) -> None:
        self.spark = spark
        self.url = url
        self.options = dict(options or {})
        self.max_connections = max_connections

    def name_of(self, schema: str, table: str) -> str:
        """Return the qualified name of a table in the database specified by the JDBC URL."""
        return qualified_name(schema, table)

    def create_schema(self, schema: str) -> None:
        """Create a schema if it does not exist."""
        with closing(self._connect()) as connection:
            with closing(connection.createStatement()) as statement:
                statement.execute(
                    f"CREATE SCHEMA IF NOT EXISTS {qualified_name(schema)}"
                )

    def replace(self, schema: str, table: str, df: DataFrame) -> None:
        """Overwrite a table and verify its row count.

        The check detects duplicates inserted by a task that is retried after committing.
        The table is overwritten in place, so a failed load leaves partial data until the next load.
        """
        name = self.name_of(schema, table)
        writer = df.write.option("numPartitions", self.max_connections)
        writer.jdbc(self.url, name, "overwrite", self.options)
        (loaded_count,), expected_count = self.count(schema, table).first(), df.count()
        if loaded_count != expected_count:
            raise RuntimeError(
                f"{name} holds {loaded_count} rows instead of {expected_count}"
            )

    def read(self, schema: str, table: str) -> DataFrame:
        """Read a table by name over a single connection."""
        name = self.name_of(schema, table)
        return self.spark.read.jdbc(self.url, name, properties=self.options)

    def count(self, schema: str, table: str) -> DataFrame:
        """Return a single row with the table's ``row_count``, pushed down to the warehouse."""
        query = (
            f"(SELECT COUNT(*) AS loaded FROM {self.name_of(schema, table)}) counted"
        )
        count_df = self.spark.read.jdbc(self.url, query, properties=self.options)
        return count_df.selectExpr("CAST(loaded AS BIGINT) AS row_count")

    def _connect(self) -> JavaObject:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        return java.sql.DriverManager.getConnection(self.url, properties)
