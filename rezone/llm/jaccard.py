"""Jaccard similarity threshold and derived filter bounds, in exact integer arithmetic."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import Column


class JaccardThreshold:
    """Minimum Jaccard similarity (intersection over union) for two sets to match."""

    def __init__(self, threshold: float):
        self._part, self._whole = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )
        if not 0 < self._part <= self._whole:
            raise ValueError(
                f"The threshold must be above 0 and at most 1, not {threshold}."
            )

    def is_met[T: (np.ndarray, Column)](self, intersection_size: T, union_size: T) -> T:
        """Return whether ``intersection_size / union_size`` is at least the threshold."""
        return intersection_size * self._whole >= union_size * self._part

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return prefix filter lengths: under any common token order, the prefixes of matching sets overlap."""
        return np.minimum(sizes * (self._whole - self._part) // self._whole + 1, sizes)

    def smallest_partners(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum size of a matching set (length filter)."""
        return -(-sizes * self._part // self._whole)

    def largest_partners(self, sizes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set that shares no token before each position (positional filter)."""
        return (sizes - positions) * (self._part + self._whole) // self._part - sizes
