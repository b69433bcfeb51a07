"""Forecast daily demand per category from weekly seasonality and a linear trend."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.exact import sum_or_zero
from quayside.functions.nulls import fill_null
from quayside.sources.workspace import checkpoint

# Half-life of the exponential decay that down-weights older weeks.
_HALF_LIFE_WEEKS = 26
# After this many weeks without shipments in any category, further empty weeks are treated as
# missing data rather than zero demand.
_MAX_GAP_WEEKS = 4


def forecast_demand(shipments: DataFrame, first_day: date, days: int = 14) -> DataFrame:
    """Forecast each category's units for ``days`` days from all shipments before ``first_day``.

    A recency-weighted linear regression on a category's weekly totals gives its level. Few
    categories have enough rows to estimate their own day-of-week seasonality, so it is pooled
    across all of them. ``actual_units`` holds the units actually shipped.
    """
    day = F.col("forecast_day")
    daily = checkpoint(
        shipments.where(F.col("quantity_units") > 0)
        .groupBy("category", F.to_date("ship_date").alias("forecast_day"))
        .agg(F.sum("quantity_units").alias("units"))
    )
    week = F.floor(F.datediff(day, F.lit(first_day)) / 7)
    history = daily.where(day < first_day).withColumn("week", week)
    weeks, units_by_weekday = _collect_weekly_units(history)
    # Add-one smoothing makes the seasonality uniform when there is no history.
    seasonality = 2.0 ** (weeks / _HALF_LIFE_WEEKS) @ units_by_weekday + 1
    weekday_shares = F.lit((seasonality / seasonality.sum()).tolist())
    weekly_units = F.greatest(F.col("level") + F.col("slope") * week, F.lit(0.0))
    horizon = [first_day + timedelta(days=offset) for offset in range(days)]
    return (
        _fit_trend_lines(history, weeks)
        .withColumn("forecast_day", F.explode(F.lit(horizon)))
        .join(daily, ["category", "forecast_day"], "left")
        .select(
            "category",
            day,
            fill_null("units", 0).alias("actual_units"),
            (weekly_units * weekday_shares[F.weekday(day)]).alias("forecast_units"),
        )
    )


def _collect_weekly_units(history: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the weeks with shipments and their units per weekday, Monday first.

    There is at most one row per calendar week, so the result is safe to collect to the driver.
    """
    weekday = F.weekday("forecast_day")
    units = F.col("units").cast("double")
    totals = (
        sum_or_zero(F.when(weekday == day_index, units)) for day_index in range(7)
    )
    table = np.array(history.groupBy("week").agg(*totals).collect(), float).reshape(
        -1, 8
    )
    return table[:, 0].astype(np.int64), table[:, 1:]


def _compute_regression_sums(weeks: np.ndarray) -> pa.Table:
    """Compute the weighted least squares sums over observed weeks from each ``first_week`` on."""
    padded_weeks = (weeks[:, None] + np.arange(_MAX_GAP_WEEKS + 1)).clip(max=-1)
    observed_weeks = np.unique(np.append(padded_weeks, -1))[::-1]
    weights = 2.0 ** (observed_weeks / _HALF_LIFE_WEEKS)
    terms = {
        "w": weights,
        "ww": weights**2,
        "wt": weights * observed_weeks,
        "wtt": weights * observed_weeks**2,
    }
    sums = {name: term.cumsum() for name, term in terms.items()}
    return pa.table({"first_week": observed_weeks, **sums})


def _fit_trend_lines(history: DataFrame, weeks: np.ndarray) -> DataFrame:
    """Fit each category's weekly units as ``level + slope * week``; the last history week is -1.

    Weeks without shipments have no rows but count as zero. The slope is shrunk by the fraction
    that noise alone would explain. In the names of the regression sums, ``w`` is the weight,
    ``t`` the week and ``y`` the units.
    """
    week, units = F.col("week"), F.col("units")
    weighted_units = F.pow(F.lit(2.0), week / _HALF_LIFE_WEEKS) * units
    sums = (
        history.groupBy("category", week)
        .agg(F.sum(units.cast("double")).alias("units"))
        .groupBy("category")
        .agg(
            F.min(week).alias("first_week"),
            F.sum(weighted_units).alias("wy"),
            F.sum(weighted_units * week).alias("wty"),
            F.sum(weighted_units * units).alias("wyy"),
        )
        .join(
            history.sparkSession.createDataFrame(_compute_regression_sums(weeks)),
            "first_week",
        )
    )
    w, ww, wt, wtt, wy, wty, wyy = map(
        F.col, ("w", "ww", "wt", "wtt", "wy", "wty", "wyy")
    )
    mean_units, mean_week = wy / w, wt / w
    week_sum_squares = wtt - mean_week * wt
    residual_dof = w * w / ww - 2
    raw_slope = F.try_divide(wty - mean_week * wy, week_sum_squares)
    explained_ss = raw_slope * raw_slope * week_sum_squares
    residual_var = F.when(
        residual_dof > 0, (wyy - mean_units * wy - explained_ss) / residual_dof
    )
    slope = fill_null(
        raw_slope * F.try_divide(explained_ss, explained_ss + 2 * F.abs(residual_var)),
        0.0,
    )
    return sums.withColumn("slope", slope).select(
        "category", "slope", (mean_units - F.col("slope") * mean_week).alias("level")
    )
