"""Deterministic rounding that does not depend on how a sum was partitioned.

Distributed sums of doubles vary in their least significant bits between runs, and truncation can
amplify that error into a whole vote. Estimates are therefore rounded to six decimals before any
comparison or truncation. All functions accept column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _round_six_decimals_sql(value: str) -> str:
    # Use floating-point arithmetic because round() would convert every value to a decimal first.
    return f"(rint({value}) + rint((({value}) - rint({value})) * 1e6) / 1e6)"


def _round_two_decimals_sql(value: str) -> str:
    return f"(rint({_round_six_decimals_sql(f'({value}) * 100')}) / 100)"


def round_six_decimals(value: str) -> Column:
    """Round ``value`` to six decimals."""
    return expr(_round_six_decimals_sql(value))


def round_two_decimals(value: str) -> Column:
    """Round ``value`` half-even to two decimals, ignoring floating-point noise."""
    return expr(_round_two_decimals_sql(value))


def percent(part: str, total: str) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is null or 0."""
    return expr(f"try_divide(100D * ({part}), {total})")


def share_percent(votes: str, valid_votes: str) -> Column:
    """Return the percentage share from exact counts, rounded half-even to two decimals (1 of 800 is 0.12)."""
    return expr(f"rint(try_divide(10000D * ({votes}), {valid_votes})) / 100")


def estimated_share(votes: str, valid_votes: str) -> Column:
    """Like :func:`share_percent`, but for weighted sums with floating-point noise."""
    return round_two_decimals(f"try_divide(100D * ({votes}), {valid_votes})")


def format_weight(weight: str) -> Column:
    """Format a weight with up to two decimals and no trailing zeros, e.g. ``1``, ``0.5`` or ``0``."""
    rounded = _round_two_decimals_sql(weight)
    return expr(
        f"if({rounded} = floor({rounded}), string(floor({rounded})), string({rounded}))"
    )
