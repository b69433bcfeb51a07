"""Split a DataFrame into consecutive batches."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ascending_batches(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` roughly equal-sized ranges of a non-null numeric column."""
    quantiles = [index / num_batches for index in range(num_batches)]
    lower_bounds = (
        df.agg(F.percentile_approx(column, quantiles, 100)).first()[0]
        or [0] * num_batches
    )
    range_col = F.col(column)
    batches = []
    for start, end in pairwise([None, *lower_bounds[1:], None]):
        batch = df if start is None else df.where(range_col >= start)
        batches.append(batch if end is None else batch.where(range_col < end))
    return batches
