"""Exact quantiles, computed without collecting a group's values in memory."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.nulls import present
from quayside.operators.ordered import ordered_groups, total
from quayside.operators.skew import lookup_join
from quayside.sources.workspace import checkpoint


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **quantiles: Fraction
) -> DataFrame:
    """Return one row per key with ``value_count`` and a column for each named quantile.

    Uses the nearest-rank method: quantile ``p`` of ``n`` non-null values is the one at ascending
    rank ``ceil(p * n)``. Values are aggregated into a histogram first, and only that is sorted.
    """
    histogram = checkpoint(
        df.where(present(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    group_sizes = histogram.groupBy(*keys).agg(F.sum("_rows").alias("value_count"))
    cumulative = ordered_groups(histogram, keys, [value_col]).preceding(
        _below=total(F.col("_rows"))
    )

    def quantile_expr(probability: Fraction) -> Column:
        cumulative_count = F.col("_below") + F.col("_rows")
        reaches_rank = (
            cumulative_count * probability.denominator
            >= F.col("value_count") * probability.numerator
        )
        return F.min(F.when(reaches_rank, F.col(value_col)))

    return (
        lookup_join(cumulative.rows(), group_sizes, keys)
        .groupBy(*keys, "value_count")
        .agg(
            *(
                quantile_expr(probability).alias(name)
                for name, probability in quantiles.items()
            )
        )
    )
