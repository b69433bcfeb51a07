"""Helpers for caching and for intermediate storage that survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Where it is unset, only a session on a single machine falls back on a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quayside-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/quayside/{prefix}-{uuid.uuid4().hex}"


def output_root(spark: SparkSession, root: str | None) -> str:
    """Return a job's output directory: ``root`` if given, otherwise a new unique path."""
    return str(root) if root else new_folder(spark, "output")


def materialize(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet under the checkpoint directory and read it back.

    This computes it once and truncates its lineage. Spark can then choose between broadcast
    and shuffle joins based on the actual file size instead of an estimate.
    """
    spark = frame.sparkSession
    path = new_folder(spark, "step")
    frame.write.parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Truncate the lineage with a reliable checkpoint, which is cheaper than writing a table."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(frame.sparkSession))
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame across the actions in a ``with`` block. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
