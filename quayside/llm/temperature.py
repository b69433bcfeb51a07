"""Temperature sampling: weight sources by a power of their token share, and tune the exponent."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class SourceSizes:
    """Histogram of source sizes: distinct positive token totals and the source count for each.

    An exponent of 1 gives weights proportional to size, and 0 gives uniform weights.
    """

    tokens: np.ndarray
    sources: np.ndarray

    def normalizer(self, exponent: float) -> float:
        """Return the divisor that normalizes ``tokens ** exponent`` to weights summing to 1."""
        return float(self.sources @ self.tokens**exponent)

    def entropy(self, exponent: float) -> float:
        """Return the entropy of the weights divided by its maximum, or 1 for a single source."""
        if self.sources.sum() < 2:
            return 1.0
        weights = self.tokens**exponent / self.normalizer(exponent)
        return float(
            -(self.sources @ (weights * np.log(weights))) / np.log(self.sources.sum())
        )

    def most_epochs(self, exponent: float, token_budget: float) -> float:
        """Return the epochs over the smallest source when sampling ``token_budget`` tokens."""
        return float(
            token_budget
            * self.tokens.min() ** (exponent - 1)
            / self.normalizer(exponent)
        )

    def choose_exponent(
        self, token_budget: float, target_entropy: float, max_epochs: float
    ) -> float:
        """Lower the exponent until the weights reach ``target_entropy`` or hit ``max_epochs``."""
        entropy_exponent = _bisect(
            lambda exponent: self.entropy(exponent) < target_entropy
        )
        epoch_limit_exponent = _bisect(
            lambda exponent: self.most_epochs(exponent, token_budget) <= max_epochs
        )
        return max(entropy_exponent, epoch_limit_exponent)


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Find the exponent in [0, 1] above which ``predicate`` is true, or 1 if it never is."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high
