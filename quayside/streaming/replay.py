"""Replay stored tables through a streaming job, for backfills and testing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayside.concurrency import map_concurrently
from quayside.operators.batching import ascending_batches
from quayside.sources.filesystem import Folder
from quayside.streaming.job import StreamJob


def replay(
    job: StreamJob, tables: Sequence[DataFrame], order_column: str, batches: int
) -> DataFrame:
    """Feed the tables to the job in batches of ascending ``order_column``, and return its result.

    The job is stopped after each batch and restarted from its checkpoint for the next.
    """
    spark = job.spark
    job_dir = Folder(spark, job.folder)
    if job_dir.has("inbox"):
        raise FileExistsError(
            f"a second replay into {job.folder} would deliver its rows twice"
        )
    input_dirs = [job_dir.child(f"inbox/{index}") for index in range(len(tables))]

    def stage_batch(batch_and_dir: tuple[DataFrame, str]) -> DataFrame:
        batch_df, input_dir = batch_and_dir
        batch_df.write.mode("append").parquet(input_dir)
        return spark.readStream.schema(batch_df.schema).parquet(input_dir)

    for batch_dfs in zip(
        *(ascending_batches(table, order_column, batches) for table in tables)
    ):
        job.catch_up(*map_concurrently(spark, stage_batch, zip(batch_dfs, input_dirs)))
    return job.result()
