"""Helpers for building Spark array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    floor,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly or inside a lambda."""
    return transform(array(value), func)[0]


def running_totals(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array in O(log n) passes."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - offset), lit(0)),
        )

    last_step = floor(log2(size(values) + 1)).cast("int")
    return aggregate(sequence(lit(0), last_step), values, add_shifted)
