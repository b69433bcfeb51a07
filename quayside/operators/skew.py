"""Utilities for detecting hot keys and handling skewed joins."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP_ROWS_SETTING = "spark.quayside.maxGroupRows"
DEFAULT_GROUP_ROWS = 100_000

_MAX_HOT_GROUPS = 10_000
_SAMPLED_ROWS_AT_LIMIT = 100
_JOIN_KEY = "_join_key"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a single task may process."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def shuffle_tasks(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Passing it explicitly stops Spark from coalescing small but compute-heavy partitions.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def tasks_for_rows(df: DataFrame) -> int:
    """Return a task count that limits each task to roughly :func:`max_group_rows` rows.

    ``df`` should be materialized. Spark sizes tasks by compressed bytes, which is too coarse
    when each row needs a lot of memory.
    """
    spark = df.sparkSession
    required_tasks = math.ceil(df.count() / max_group_rows(spark))
    return max(required_tasks, spark.sparkContext.defaultParallelism)


def split_hot_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular groups and hot groups that are too large for one task.

    The second DataFrame is None if there are no hot groups. Group sizes are estimated from a
    sample, which only affects which output a whole group goes to. The hot key hashes are
    collected to the driver; if there are more than 10,000, all groups are treated as hot.
    """
    max_rows = max_group_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / max_rows)
    key_hash = F.xxhash64(*keys)
    sizes_df = (
        df.select(key_hash.alias("group"))
        .sample(fraction, seed=0)
        .groupBy("group")
        .count()
    )
    oversized_df = sizes_df.where(F.col("count") > max_rows * fraction)
    hot_hashes = [row.group for row in oversized_df.take(_MAX_HOT_GROUPS + 1)]
    if not hot_hashes:
        return df, None
    is_hot = (
        key_hash.isin(hot_hashes) if len(hot_hashes) <= _MAX_HOT_GROUPS else F.lit(True)
    )
    return df.where(~is_hot), df.where(is_hot)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to a possibly skewed ``df`` using null-safe key equality.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle, which is not the case when the lookup was just aggregated by the same keys. Joining
    on a struct of the keys forces a separate shuffle on each side. Spark then knows both sizes:
    it broadcasts a small lookup and otherwise splits the skewed partitions. Consecutive lookups
    on the same keys would reuse a shuffle again, so combine them into a single join.
    """
    join_key = F.struct(*keys)
    value_columns = [name for name in lookup_df.columns if name not in keys]
    keyed_lookup_df = lookup_df.select(join_key.alias(_JOIN_KEY), *value_columns)
    return df.join(keyed_lookup_df, join_key == F.col(_JOIN_KEY), how).drop(_JOIN_KEY)
