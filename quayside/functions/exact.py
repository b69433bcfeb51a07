"""Deterministic sums, means and percentages that do not depend on row order.

Floating-point sums vary with partitioning, and a difference in the last bit can change a
rounded mean. Quotients are therefore rounded using integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Rounding = Callable[[Column, Column], Column]

_UINT32_RANGE = 2**32
_SUM_DECIMAL = "decimal(38,0)"


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def round_to_hundredths(value: Column) -> Column:
    """Scale a double by 100, round half to even and scale back. Returns null for infinity."""
    scaled = F.rint(value * 100)
    # Adding 0.0 normalizes -0.0 to 0.0.
    return F.when(F.abs(scaled) < float("inf"), scaled / 100 + 0.0)


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_units(value: Column | str) -> Column:
    """Aggregate function: sum 64-bit integers, overflowing only if the final result does."""
    value = F.col(value) if isinstance(value, str) else value
    high_bits_sum = F.sum(F.call_function("div", value, F.lit(_UINT32_RANGE))).cast(
        _SUM_DECIMAL
    )
    return (high_bits_sum * _UINT32_RANGE + F.sum(value % _UINT32_RANGE)).cast("bigint")


def half_even(numerator: Column, denominator: Column) -> Column:
    """Divide and round to the nearest integer, with ties to even (banker's rounding).

    The denominator must be a count. Returns null if it is zero.
    """
    numerator = numerator.cast(_SUM_DECIMAL)
    remainder = F.pmod(numerator, F.nullif(denominator * 2, F.lit(0)))
    increment = F.when(remainder * 2 >= denominator * 3, 2).when(
        remainder * 2 > denominator, 1
    )
    return F.try_divide(numerator - remainder, denominator) + increment.otherwise(0)


def half_away(numerator: Column, denominator: Column) -> Column:
    """Divide like :func:`half_even`, but round ties away from zero."""
    shifted = F.abs(numerator.cast(_SUM_DECIMAL)) * 2 + denominator
    magnitude = F.try_divide(
        shifted - F.try_mod(shifted, denominator * 2), denominator * 2
    )
    return F.when(numerator < 0, -magnitude).otherwise(magnitude)


def mean_tenths(total: Column, count: Column, rounding: Rounding) -> Column:
    """Compute the mean from an integer total and a count, rounded to one decimal place."""
    return rounding(total.cast(_SUM_DECIMAL) * 10, count).cast("double") / 10


def mean_money(total_cents: Column, count: Column, rounding: Rounding) -> Column:
    """Compute the mean amount from a total in cents, rounded to two decimal places."""
    return dollars(rounding(total_cents, count))


def percentage(count: Column, total: Column, rounding: Rounding) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded to one decimal place."""
    return mean_tenths(count * 100, total, rounding)
