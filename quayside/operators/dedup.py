"""Deterministic deduplication and top-N selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_NUMBER = "_place"


def first_per_key(
    frame: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    rows: int = 1,
    numbered_as: str | None = None,
) -> DataFrame:
    """Keep the first ``rows`` rows per key, sorted by ``order``. Null keys compare as equal.

    Spark applies limits of up to 1,000 rows in each task before the shuffle, so even a hot key
    shuffles at most that many rows per task. With a single key column, a downstream join or
    aggregation on it needs no additional shuffle.
    """
    # Spark's sort prefix covers only the first key, which may not be selective for composite
    # keys, so lead with a hash of all of them.
    hash_prefix = [F.xxhash64(*keys)] if len(keys) > 1 else []
    row_number = F.row_number().over(
        Window.partitionBy(*hash_prefix, *keys).orderBy(*order)
    )
    top_rows = frame.withColumn(_ROW_NUMBER, row_number).where(
        F.col(_ROW_NUMBER) <= rows
    )
    return (
        top_rows.withColumnRenamed(_ROW_NUMBER, numbered_as)
        if numbered_as
        else top_rows.drop(_ROW_NUMBER)
    )
