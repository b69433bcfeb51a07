"""Helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_columns(**values: object) -> list[Column]:
    """Build named literal columns for labelling report rows."""
    return [F.lit(value).alias(name) for name, value in values.items()]
