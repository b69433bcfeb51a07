"""Null-handling helpers."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def fill_null(value: Column | str, default: object) -> Column:
    """Replace null with ``default``. Empty strings are left unchanged."""
    return F.coalesce(value, F.lit(default))


def present(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))
