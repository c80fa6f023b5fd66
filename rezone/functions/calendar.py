"""Lookups between election years, boundary vintages and participating states.

A calendar has only one entry per election, so it is inlined as literals rather than joined. This
allows predicate pushdown and avoids shuffling on the low-cardinality period key.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import expr

from rezone.functions.literals import sql_literal
from rezone.rules import COVERAGE, Coverage


def _year_lookup_sql(
    mapping: Mapping[int, object], year: str, value_type: str = "int"
) -> str:
    return f"try_element_at(CAST({sql_literal(mapping)} AS map<int, {value_type}>), {year})"


def _years_array_sql(years: list[int]) -> str:
    return f"CAST({sql_literal(years)} AS array<int>)"


def latest_year_as_of(years: list[int], year: str) -> Column:
    """Return the latest of ``years`` at or before ``year``, or null if there is none."""
    return expr(
        f"array_max(filter({_years_array_sql(years)}, listed -> listed <= {year}))"
    )


@dataclass(frozen=True)
class Calendar:
    """Election calendar that maps each period to the boundary vintage it used."""

    vintages: Mapping[int, int]

    @property
    def periods(self) -> list[int]:
        """The election years in ascending order."""
        return sorted(self.vintages)

    def each_period(self) -> Column:
        """Return an expression that explodes each row into one row per ``period``."""
        return expr(f"explode({_years_array_sql(self.periods)}) AS period")

    def lists(self, period: str = "period") -> Column:
        """Return whether the period is in the calendar."""
        return expr(
            f"{period} IN ({', '.join(map(str, self.periods))})"
            if self.vintages
            else "false"
        )

    def vintage_of(self, period: str = "period") -> Column:
        """Return the boundary vintage for a period. A period missing from the calendar maps to itself."""
        return expr(f"coalesce({_year_lookup_sql(self.vintages, period)}, {period})")

    def periods_of(self, vintage: str = "vintage") -> Column:
        """Return an array of the periods that used a vintage.

        A vintage missing from the calendar maps to its own year, unless that year uses another vintage.
        """
        periods_by_vintage = {
            year: [] for year in (*self.vintages, *self.vintages.values())
        }
        for period in self.periods:
            periods_by_vintage[self.vintages[period]].append(period)
        return expr(
            f"coalesce({_year_lookup_sql(periods_by_vintage, vintage, 'array<int>')}, array({vintage}))"
        )

    def predecessor(self, period: str = "period") -> Column:
        """Return the previous election period, or null for the first."""
        return expr(
            _year_lookup_sql(
                {later: earlier for earlier, later in pairwise(self.periods)}, period
            )
        )

    def successor(self, period: str = "period") -> Column:
        """Return the next election period, or null for the last."""
        return expr(_year_lookup_sql(dict(pairwise(self.periods)), period))


def state_voted(
    period: str = "period", state: str = "state_code", coverage: Coverage = COVERAGE
) -> Column:
    """Return whether a state took part in an election. Unknown states count from ``coverage.everyone_from``."""
    first_year_by_state = {
        **dict.fromkeys(coverage.founding_states, 0),
        **coverage.joined_in,
    }
    first_year = f"try_element_at(CAST({sql_literal(first_year_by_state)} AS map<string, int>), {state})"
    voted = f"{period} >= coalesce({first_year}, {coverage.everyone_from})"
    if not coverage.states_in:
        return expr(voted)
    period_states = _year_lookup_sql(coverage.states_in, period, "array<string>")
    return expr(
        f"if({period_states} IS NULL, {voted}, coalesce(array_contains({period_states}, {state}), false))"
    )
