"""Detect stock counts that deviate from their position's usual depletion and refill pattern.

Each position's daily usage, full level and count noise are estimated from quantiles, which are
robust to a few incorrect counts. A count is normal if it is explained by ordinary usage since the
previous count, or by a refill after stock ran low. Positions with few counts fall back on
category-level estimates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.nulls import fill_null, present
from quayside.functions.times import MICROS_PER_DAY, elapsed_micros, moment
from quayside.layers.silver import POSITION_KEY, all_known
from quayside.operators.ordered import latest, ordered_groups
from quayside.operators.skew import lookup_join
from quayside.sources.workspace import materialize

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_SCALE_FACTOR = 1.4826
# Fractions of the full level: the prior for a position's noise, the level below which a refill
# is expected, and the maximum level after a refill.
_PRIOR_NOISE = 0.03
_REFILL_THRESHOLD_RATIO = 1 / 3
_MAX_REFILL_RATIO = 1.25
# Weight of the noise prior, as a number of observed steps (pairs of consecutive counts).
_PRIOR_STEPS = 8
# Quantile used as the full level for 2, 3, ... and 10 or more counts. Never selects the maximum.
_FULL_LEVEL_QUANTILES = [0.5, 0.6, 0.75, 0.8, 0.8, 0.8, 0.8, 0.8, 0.9]


def detect_count_anomalies(inventory: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return silver counts that are negative or over ``threshold`` deviations from expected.

    Every count is checked. To avoid flagging the neighbours of an outlier, the count after a
    suspect one is also compared with the count before it, and a position's first count is
    validated against the next two. A count without such neighbours, or with an unknown warehouse,
    product or timestamp, only has to lie between empty and full.
    """
    current, previous, second_previous = (
        F.col(name) for name in ("this", "last", "before_last")
    )
    first, second, third = (
        F.col("opening")[name] for name in ("before_last", "last", "this")
    )

    def is_consistent(
        count: Column, earlier: Column, max_score: float = threshold
    ) -> Column:
        # A lambda is not inlined; five inlined copies of this check would be too large to compile.
        pairs = F.array(F.array(count, earlier))
        return (
            F.transform(pairs, lambda pair: _anomaly_score(pair[0], pair[1]))[0]
            <= max_score
        )

    is_first_outlier = (
        ~is_consistent(second, first)
        & ~is_consistent(third, first)
        & is_consistent(third, second)
    )
    is_previous_outlier = ~is_consistent(
        previous, second_previous, threshold / 2
    ) & is_consistent(current, second_previous)
    is_second = previous.isNotNull() & second_previous.isNull()
    is_suppressed = fill_null(
        F.when(is_second, is_first_outlier).otherwise(is_previous_outlier), False
    )
    stock = current["stock_units"]
    score = F.col("anomaly_score")
    expected = (
        F.when(previous.isNotNull(), _nearest_expected_level(current, previous))
        .when(
            is_first_outlier & (current == first),
            second["stock_units"] + _expected_usage(second, first),
        )
        .otherwise(
            F.greatest(F.least(stock, _MAX_REFILL_RATIO * F.col("ceiling")), F.lit(0.0))
        )
    )
    reason = F.when(stock < 0, "negative_stock").when(
        stock < F.col("expected_units"), "too_low"
    )
    return (
        _with_stock_profile(materialize(_steps(inventory)))
        .withColumn("expected_units", expected)
        .withColumn(
            "anomaly_score", F.abs(stock - F.col("expected_units")) / F.col("noise")
        )
        .where((stock < 0) | ((score > threshold) & ~is_suppressed))
        .select(
            "record_no",
            *POSITION_KEY,
            "this.snapshot_date",
            "this.stock_units",
            "expected_units",
            "daily_use",
            score,
            reason.otherwise("too_high").alias("reason"),
        )
    )


def _steps(inventory: DataFrame) -> DataFrame:
    """Return each count as ``this``, with per-position lags ``last`` and ``before_last``."""
    in_series = F.col("in_series")
    micros = elapsed_micros(moment(date(1970, 1, 1)), F.col("snapshot_date"))
    counts = inventory.select(
        "record_no",
        *POSITION_KEY,
        "category",
        F.struct("snapshot_date", "stock_units", micros.alias("micros")).alias("this"),
        (all_known("warehouse") & present("product_code", "snapshot_date")).alias(
            "in_series"
        ),
    )
    return (
        ordered_groups(materialize(counts), POSITION_KEY, ["this"])
        .preceding(last=latest(F.when(in_series, F.col("this"))))
        .preceding(before_last=latest(F.col("last")))
        .rows()
    )


def _with_stock_profile(steps: DataFrame) -> DataFrame:
    """Add each position's stock profile, using category estimates where it has too few steps."""
    position_profiles = materialize(_estimate_position_profiles(steps))
    step_count = F.col("steps")
    has_enough_steps = step_count >= _PRIOR_STEPS
    full_level = F.col("full_level")
    category_profiles = position_profiles.groupBy("category").agg(
        F.percentile_approx(F.when(step_count > 0, full_level), 0.9).alias(
            "pooled_level"
        ),
        F.percentile_approx(F.when(step_count > 2, F.col("daily_use")), 0.5).alias(
            "pooled_use"
        ),
    )
    ceiling = F.greatest(full_level, "pooled_level")
    pooled_use = fill_null("pooled_use", 0.0)
    # When the daily usage estimate is unreliable, treat all usage between counts as uncertain.
    usage_uncertainty = F.greatest("daily_use", pooled_use) * fill_null(
        "days_apart", 0.0
    )
    pooled_noise = F.greatest(
        F.hypot(_PRIOR_NOISE * full_level, usage_uncertainty), F.lit(1.0)
    )
    profiles = (
        lookup_join(position_profiles, category_profiles, ["category"])
        .withColumns(
            {
                "ceiling": ceiling,
                "full_level": F.when(has_enough_steps, full_level).otherwise(ceiling),
                "daily_use": F.when(step_count > 2, F.col("daily_use")).otherwise(
                    pooled_use
                ),
            }
        )
        .withColumn(
            "noise", F.when(has_enough_steps, F.col("noise")).otherwise(pooled_noise)
        )
        .select(*POSITION_KEY, "opening", "ceiling", "full_level", "daily_use", "noise")
    )
    return lookup_join(steps, profiles, POSITION_KEY, "inner")


def _estimate_position_profiles(steps: DataFrame) -> DataFrame:
    """Estimate ``daily_use``, ``full_level`` and ``noise`` for each position.

    ``opening`` holds the position's first three counts.
    """
    current, previous, second_previous = (
        F.col(name) for name in ("this", "last", "before_last")
    )
    stock = current["stock_units"].cast("double")
    step_count = F.count(previous)
    days = _days_between(previous, current)
    last_three = F.struct(second_previous, previous, current)
    median_usage = F.percentile_approx((previous["stock_units"] - stock) / days, 0.5)
    quantile_index = F.least(
        F.count("*") - 2, F.lit(len(_FULL_LEVEL_QUANTILES) - 1)
    ).cast("int")
    levels = steps.groupBy(*POSITION_KEY).agg(
        F.greatest(median_usage, F.lit(0.0)).alias("daily_use"),
        F.get(F.percentile_approx(stock, _FULL_LEVEL_QUANTILES), quantile_index).alias(
            "full_level"
        ),
    )
    observed_std = _MAD_SCALE_FACTOR * F.percentile_approx(
        F.abs(stock - _expected_remaining_stock(current, previous)), 0.5
    )
    prior_std = _PRIOR_NOISE * F.col("full_level")
    variance = (step_count * observed_std**2 + _PRIOR_STEPS * prior_std**2) / (
        step_count + _PRIOR_STEPS
    )
    return (
        lookup_join(steps, levels, POSITION_KEY, "inner")
        .groupBy(*POSITION_KEY, "daily_use", "full_level")
        .agg(
            F.max("category").alias("category"),
            step_count.alias("steps"),
            F.avg(days).alias("days_apart"),
            F.greatest(F.sqrt(variance), F.lit(1.0)).alias("noise"),
            F.min(F.when(present("before_last"), last_three)).alias("opening"),
        )
    )


def _days_between(earlier: Column, count: Column) -> Column:
    return (count["micros"] - earlier["micros"]) / MICROS_PER_DAY


def _expected_usage(count: Column, earlier: Column) -> Column:
    return F.col("daily_use") * _days_between(earlier, count)


def _expected_remaining_stock(count: Column, earlier: Column) -> Column:
    remaining = earlier["stock_units"] - _expected_usage(count, earlier)
    return F.when(remaining < 0, 0.0).otherwise(remaining)


def _nearest_expected_level(count: Column, earlier: Column) -> Column:
    """Return the expected remaining stock, or the refilled level if a due refill fits better."""
    stock = count["stock_units"]
    full_level = F.col("full_level")
    remaining = _expected_remaining_stock(count, earlier)
    refilled = F.least(
        F.greatest(stock, full_level - _expected_usage(count, earlier), remaining),
        _MAX_REFILL_RATIO * full_level,
    )
    was_refilled = (remaining < _REFILL_THRESHOLD_RATIO * full_level) & (
        F.abs(stock - refilled) < F.abs(stock - remaining)
    )
    return F.when(was_refilled, refilled).otherwise(remaining)


def _anomaly_score(count: Column, earlier: Column) -> Column:
    return F.abs(
        count["stock_units"] - _nearest_expected_level(count, earlier)
    ) / F.col("noise")
