"""Reference SQL definitions of the job outputs.

Each ``.sql`` file next to the jobs defines one relation in DuckDB SQL, written for clarity rather
than scale. A ``-- uses: a, b`` directive declares its dependencies, and ``-- instead of a: b``
substitutes ``b`` wherever those dependencies read ``a``. The tests validate the Spark jobs against
these definitions; the jobs themselves never read them.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INSTEAD_OF_PATTERN = re.compile(r"^-- instead of (\w+): (\w+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str, statements: dict[str, str]) -> list[str]:
    deps = [
        dep
        for line in _USES_PATTERN.findall(statements[name])
        for dep in line.split(", ")
    ]
    return [
        *dict.fromkeys(
            relation
            for dep in deps
            for relation in _resolve_dependencies(dep, statements)
        ),
        name,
    ]


def has_sql_definition(name: str) -> bool:
    """Return whether the job ``name`` has a reference SQL definition."""
    return name in _load_statements()


def build_sql_definition(name: str) -> str:
    """Build a self-contained query for ``name`` over views named after the input tables."""
    statements = dict(_load_statements())
    for original, replacement in _INSTEAD_OF_PATTERN.findall(statements[name]):
        statements[original] = f"-- uses: {replacement}\nSELECT * FROM {replacement}\n"
    ctes = (
        f"{cte} AS MATERIALIZED (\n{statements[cte]})"
        for cte in _resolve_dependencies(name, statements)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
