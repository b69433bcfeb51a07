"""Skew-tolerant running totals, previous values and ranks over ordered groups.

A window function sends a whole group to one task, so only non-skewed groups use a plain window.
Hot groups are range-partitioned into consecutive slices. Each slice is aggregated independently,
and one summary row per slice carries its result into the following slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.functions.nulls import fill_null, present
from quayside.operators.skew import lookup_join, shuffle_tasks, split_hot_groups
from quayside.sources.workspace import materialize

_SLICE = "_slice"
_POSITION = "_position"
_WHOLE_TABLE = "_whole_table"


@dataclass(frozen=True)
class Fold:
    """An associative aggregation of a value over consecutive rows."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    of_slice: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> Fold:
    """Return a fold for the running sum, which is 0 when there are no preceding rows."""
    return Fold(
        value,
        over=lambda column, window: fill_null(F.sum(column).over(window), 0),
        of_slice=F.sum,
        combine=lambda earlier, later: fill_null(earlier, 0) + later,
    )


def max_fold(value: Column) -> Fold:
    """Return a fold for the running maximum, which is null when there are no preceding rows."""
    return Fold(
        value,
        over=lambda column, window: F.max(column).over(window),
        of_slice=F.max,
        combine=F.greatest,
    )


def latest(value: Column) -> Fold:
    """Return a fold for the last non-null value."""
    return Fold(
        value,
        over=lambda column, window: F.last(column, ignorenulls=True).over(window),
        of_slice=lambda column: F.max_by(
            column, F.when(column.isNotNull(), F.col(_POSITION))
        ),
        combine=lambda earlier, later: F.coalesce(later, earlier),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A grouped and ordered DataFrame. Create one with :func:`ordered_groups`."""

    keys: Sequence[str]
    order: Sequence[Column | str]
    ordinary: DataFrame | None
    sliced: DataFrame | None

    def preceding(self, **folds: Fold) -> OrderedGroups:
        """Add one column per named fold, aggregated over all preceding rows in the group."""
        window = _preceding_rows_window(self.keys, self.order)
        columns = {name: fold.over(fold.value, window) for name, fold in folds.items()}
        return replace(
            self,
            ordinary=(
                None if self.ordinary is None else self.ordinary.withColumns(columns)
            ),
            sliced=(
                None
                if self.sliced is None
                else _fold_slices(self.sliced, self.keys, folds)
            ),
        )

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by ``condition``. Dropped rows are excluded from subsequent folds."""
        return replace(
            self,
            ordinary=None if self.ordinary is None else self.ordinary.where(condition),
            sliced=None if self.sliced is None else self.sliced.where(condition),
        )

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far, in no particular order."""
        if self.sliced is None:
            return self.ordinary
        hot_df = self.sliced.drop(_SLICE, _POSITION, _WHOLE_TABLE)
        return hot_df if self.ordinary is None else self.ordinary.unionByName(hot_df)


def ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    num_partitions: int | None = None,
) -> OrderedGroups:
    """Group ``df`` by ``keys``, or as one group if there are none, and order each group.

    Rows that tie on ``order`` land in the same slice, so the sort key should be nearly unique.
    ``df`` is scanned more than once, so materialize it first if it is expensive to compute.
    ``num_partitions`` sets the partition count for non-skewed groups; by default Spark decides.
    """
    if keys:
        non_skewed_df, hot_df = split_hot_groups(df, keys)
        if num_partitions:
            non_skewed_df = non_skewed_df.repartition(num_partitions, *keys)
    else:
        keys = [_WHOLE_TABLE]
        non_skewed_df = None
        hot_df = df.withColumn(_WHOLE_TABLE, F.lit(True))
    return OrderedGroups(
        keys,
        order,
        non_skewed_df,
        None if hot_df is None else _slice(hot_df, keys, order),
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str, name: str
) -> DataFrame:
    """Add each row's rank within its group by descending ``value_col``, which must be non-null.

    The rank is 1 plus the number of rows with a greater value. ``id_col`` must be unique within
    a group, so that even a very large tie can be split across slices.
    """
    is_new_value = ~F.col(value_col).eqNullSafe(F.col("_value_before"))
    new_rank = F.when(is_new_value, F.col("_rows_before") + 1)
    return (
        ordered_groups(df, keys, [F.desc(value_col), id_col])
        .preceding(_rows_before=total(F.lit(1)), _value_before=latest(F.col(value_col)))
        .preceding(_tie_rank=latest(new_rank))
        .rows()
        .select(*df.columns, F.coalesce(new_rank, "_tie_rank").alias(name))
    )


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _slice(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    range_partitioned = df.repartitionByRange(shuffle_tasks(df), *keys, *order)
    indexed = range_partitioned.sortWithinPartitions(*keys, *order).withColumns(
        {_SLICE: F.spark_partition_id(), _POSITION: F.monotonically_increasing_id()}
    )
    # Range boundaries are randomly sampled, so materialize to give every reader the same slices.
    return materialize(indexed)


def _fold_slices(
    sliced: DataFrame, keys: Sequence[str], folds: Mapping[str, Fold]
) -> DataFrame:
    slice_key = [*keys, _SLICE]
    preceding_slices = _preceding_rows_window(keys, [_SLICE])
    preceding_in_slice = _preceding_rows_window(slice_key, [_POSITION])
    slice_aggregates = sliced.groupBy(*slice_key).agg(
        *(fold.of_slice(fold.value).alias(name) for name, fold in folds.items())
    )
    carry = F.struct(
        *(
            fold.over(F.col(name), preceding_slices).alias(name)
            for name, fold in folds.items()
        )
    )
    result_columns = {
        name: fold.combine(
            F.col("_carried")[name], fold.over(fold.value, preceding_in_slice)
        )
        for name, fold in folds.items()
    }
    # Only a slice's first group can start in an earlier slice, so at most one row per slice is
    # broadcast.
    has_preceding_slice = F.count("*").over(preceding_slices) > 0
    carry_df = slice_aggregates.select(
        *slice_key, F.when(has_preceding_slice, carry).alias("_carried")
    )
    carry_df = F.broadcast(carry_df.where(present("_carried")))
    repartitioned = sliced.repartitionById(shuffle_tasks(sliced), _SLICE)
    return (
        lookup_join(repartitioned, carry_df, slice_key)
        .withColumns(result_columns)
        .drop("_carried")
    )
