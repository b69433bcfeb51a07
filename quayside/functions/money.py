"""Monetary arithmetic that is exact to the cent regardless of row order.

Floating-point sums vary with partitioning, and a difference in the last bit can change a
rounded mean. Amounts are therefore summed as integer cents. Amounts of 10**25 or more would
overflow a decimal total, so they are tracked separately as doubles.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.exact import Rounding, sum_or_zero

_CENTS_DECIMAL = "decimal(28,0)"
_EXCESS_THRESHOLD = 1e25


class Money(NamedTuple):
    """A monetary amount stored in two columns, ``<name>_cents`` and ``<name>_excess``."""

    cents: Column
    excess: Column

    @classmethod
    def of(cls, amount: Column | str) -> Money:
        """Split a double with two decimal places into cents and excess, treating null as 0."""
        amount = F.col(amount) if isinstance(amount, str) else amount
        scaled = F.rint(amount * 100)
        is_excess = F.abs(amount) >= _EXCESS_THRESHOLD
        # Spark casts double to decimal via a string; casting through bigint avoids that.
        bigint_cents = scaled.try_cast("bigint").cast(_CENTS_DECIMAL)
        fallback_cents = F.when(~is_excess, scaled).otherwise(0.0).cast(_CENTS_DECIMAL)
        return cls(
            F.coalesce(bigint_cents, fallback_cents),
            F.when(is_excess, amount).otherwise(0.0),
        )

    @classmethod
    def named(cls, name: str) -> Money:
        """Reference the existing ``<name>_cents`` and ``<name>_excess`` columns."""
        return cls(F.col(f"{name}_cents"), F.col(f"{name}_excess"))

    def alias(self, name: str) -> Money:
        """Alias the two columns as ``<name>_cents`` and ``<name>_excess``."""
        return Money(
            self.cents.alias(f"{name}_cents"), self.excess.alias(f"{name}_excess")
        )

    def map(self, linear_fn: Callable[[Column], Column]) -> Money:
        """Apply a linear operation, such as a sum or difference, to both columns."""
        return Money(*map(linear_fn, self))

    def total(self) -> Money:
        """Aggregate function: sum the amounts, returning 0 if there are none."""
        return self.map(sum_or_zero)

    def minus(self, other: Money) -> Money:
        """Subtract ``other`` from this amount."""
        return Money(self.cents - other.cents, self.excess - other.excess)

    def dollars(self) -> Column:
        """Return the amount in dollars, as a double with two decimal places."""
        return self.cents.cast("double") / 100 + self.excess

    def in_cents(self) -> Column:
        """Return the amount in cents, as a double."""
        return self.cents.cast("double") + self.excess * 100

    def mean(self, count: Column, rounding: Rounding) -> Column:
        """Return this total divided by ``count`` as a two-decimal double; null if it is zero."""
        return Money(
            rounding(self.cents, count), F.try_divide(self.excess, count)
        ).dollars()


def sum_money(amount: Column | str) -> Column:
    """Aggregate function: sum two-decimal amounts exactly, returning 0 if there are none."""
    return Money.of(amount).total().dollars()
