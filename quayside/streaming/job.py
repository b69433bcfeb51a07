"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_shuffle_partitions(stream_df: DataFrame, num_partitions: int) -> DataFrame:
    """Set the stream's shuffle partitions in a new session, so other jobs are not affected."""
    spark = stream_df.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - isolated_session.conf.getAll.items():
        # Configs that cannot be set per session are application-wide, so both already share them.
        with suppress(AnalysisException):
            isolated_session.conf.set(key, value)
    isolated_session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    stream_df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


class StreamJob(ABC):
    """Base class for a streaming job that keeps its tables and checkpoints in one directory.

    Restarted on the same directory, a job resumes from its checkpoints with exactly-once
    semantics. No job uses a watermark, because arbitrarily late records must still be processed.
    State that grows with the input would therefore never be evicted from a state store, so it is
    kept in tables instead.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the writers for the raw streams, keyed by checkpoint names that must not change."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output table as of the last committed micro-batch."""

    def start(
        self, *streams: DataFrame, **trigger_kwargs: object
    ) -> list[StreamingQuery]:
        """Start the job with the given ``DataStreamWriter.trigger`` arguments (default: hourly)."""
        return [
            writer.option("checkpointLocation", f"{self.folder}/progress/{name}")
            .trigger(**(trigger_kwargs or {"processingTime": "1 hour"}))
            .start()
            for name, writer in self.writers(*streams).items()
        ]

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        queries = self.start(*streams, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
