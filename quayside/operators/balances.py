"""Daily running balances computed from daily changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.times import month_of


def daily_balances(
    changes: DataFrame, report_days: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Return each key's running totals for every report day on or after its first change.

    ``changes`` has one row per ``key`` and ``day``, so the date range bounds the rows per key.
    ``report_days`` has distinct dates in ``report_day``. The result has ``report_day`` and the
    columns of the latest change as of that day, with ``measures`` replaced by cumulative sums.
    Each balance is exploded into the months it spans, so the range join runs as an equi-join.
    """
    window = Window.partitionBy(key).orderBy("day")
    last_report_day = report_days.agg(F.max("report_day")).scalar()
    periods = changes.withColumns(
        {
            **{name: F.sum(name).over(window) for name in measures},
            "_until": F.least(
                F.date_sub(F.lead("day").over(window), 1), last_report_day
            ),
        }
    ).where(F.col("day") <= F.col("_until"))
    months = F.sequence(month_of("day"), month_of("_until"), F.expr("INTERVAL 1 MONTH"))
    calendar = report_days.withColumn("_month", month_of("report_day"))
    return (
        periods.withColumn("_month", F.explode(months))
        .join(calendar, "_month")
        .where(F.col("report_day").between(F.col("day"), F.col("_until")))
        .select("report_day", *changes.columns)
    )
