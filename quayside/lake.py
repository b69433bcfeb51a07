"""Storage layout of the data lake layers under one root directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from quayside.ingest.bronze import BronzeFolder
from quayside.sources.targets import CatalogTarget
from quayside.sources.versions import VersionStore
from quayside.sources.workspace import output_root


class Lake:
    """The layer stores under ``root``, which defaults to a new shared directory.

    Tables are published to the schemas of ``database`` if given, otherwise to the unqualified
    SILVER and GOLD schemas.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = output_root(spark, root)
        self.bronze = BronzeFolder(spark, self.path("bronze"))
        self.silver = VersionStore(spark, self.path("silver"))
        self.gold = VersionStore(spark, self.path("gold"))
        self.catalog = CatalogTarget(spark, self.path("published"), database)

    def path(self, *parts: str) -> str:
        """Return a path under the lake root."""
        return "/".join([self.root, *parts])
