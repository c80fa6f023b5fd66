"""Render Python values as Spark SQL literals for use in SQL expression strings."""

from __future__ import annotations

from collections.abc import Mapping
from numbers import Integral, Real


def sql_literal(value) -> str:
    """Recursively convert ``None``, a string, number, mapping or sequence to a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape "$" to prevent Spark's variable substitution from expanding "${...}".
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, Integral):
        return str(value)
    if isinstance(value, Real):
        return f"{float(value)!r}D"
    if isinstance(value, Mapping):
        return f"map({', '.join(sql_literal(part) for entry in value.items() for part in entry)})"
    return f"array({', '.join(map(sql_literal, value))})"
