"""Election-specific settings and their JSON overrides.

Settings are fully validated on load, so a job rejects a malformed file before it writes anything.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from rezone.functions.calendar import Calendar
from rezone.functions.delimited import ENCODINGS
from rezone.functions.text import AliasRules
from rezone.rules import Coverage, ElectionRules, SheetLayout
from rezone.runtime import MAX_YEARS

MAX_PREAMBLE_LINES = 10_000

# A parser takes a JSON value and its field path, and returns the validated value.
Parser = Callable[[object, str], object]


class SettingsError(ValueError):
    """Raised when a settings file is malformed."""


def _require(condition: object, name: str, expected: str, value: object) -> None:
    if not condition:
        raise SettingsError(f"{name} must be {expected}, but is {value!r}.")


def _integer_parser(minimum: int, maximum: int) -> Parser:
    def parse(value: object, name: str) -> int:
        _require(
            type(value) is int and minimum <= value <= maximum,
            name,
            f"an integer in {minimum}..{maximum}",
            value,
        )
        return value

    return parse


_parse_year = _integer_parser(0, MAX_YEARS - 1)


def _parse_string(value: object, name: str) -> str:
    _require(isinstance(value, str) and value, name, "a text that is not empty", value)
    return value


def _parse_encoding(value: object, name: str) -> str:
    _require(value in ENCODINGS, name, f"one of {', '.join(ENCODINGS)}", value)
    return value


def _list_parser(parse_item: Parser) -> Parser:
    def parse(value: object, name: str) -> tuple:
        _require(isinstance(value, list), name, "a list", value)
        return tuple(
            parse_item(item, f"{name}[{index}]") for index, item in enumerate(value)
        )

    return parse


def _year_map_parser(parse_item: Parser) -> Parser:
    def parse(value: object, name: str) -> dict:
        is_valid = isinstance(value, dict) and all(
            re.fullmatch("[0-9]{1,4}", year) for year in value
        )
        _require(is_valid, name, "an object whose keys are years", value)
        return {
            int(year): parse_item(item, f"{name}.{year}")
            for year, item in value.items()
        }

    return parse


def _parse_fields(value: object, name: str, **parsers: Parser) -> dict:
    _require(isinstance(value, dict), name, "an object", value)
    if unknown_fields := sorted(set(value) - set(parsers)):
        raise SettingsError(
            f"Unknown fields {unknown_fields} in {name}; choose from {list(parsers)}."
        )
    return {
        field: parsers[field](item, f"{name}.{field}") for field, item in value.items()
    }


def _parse_alias(value: object, name: str) -> tuple[str, str]:
    rule = _list_parser(_parse_string)(value, name)
    _require(len(rule) == 2, name, "a pattern and its replacement", value)
    return rule


def _parse_layout(value: object, name: str) -> SheetLayout:
    parsers = {
        "encoding": _parse_encoding,
        "preamble_lines": _integer_parser(0, MAX_PREAMBLE_LINES),
        "header_rows": _integer_parser(1, 3),
    }
    fields = _parse_fields(value, name, **parsers)
    _require(
        len(fields) == len(parsers), name, f"an object with {', '.join(parsers)}", value
    )
    return SheetLayout(**fields)


def _parse_elections(value: object, name: str) -> dict[int, int]:
    periods_by_vintage = _year_map_parser(_list_parser(_parse_year))(value, name)
    vintages = {
        period: vintage
        for vintage, periods in periods_by_vintage.items()
        for period in periods
    }
    _require(
        len(vintages) == sum(map(len, periods_by_vintage.values())),
        name,
        "free of repeated periods",
        value,
    )
    return vintages


def _coverage(value: object, name: str) -> dict:
    def parse_joined_in(years: object, field: str) -> dict[str, int]:
        _require(isinstance(years, dict), field, "an object", years)
        return {
            state: _parse_year(year, f"{field}.{state}")
            for state, year in years.items()
        }

    parse_states = _list_parser(_parse_string)
    return _parse_fields(
        value,
        name,
        founding_states=parse_states,
        joined_in=parse_joined_in,
        everyone_from=_parse_year,
        states_in=_year_map_parser(parse_states),
    )


def _reject_duplicate_keys(members: list[tuple[str, object]]) -> dict:
    _require(
        len(dict(members)) == len(members),
        "An object",
        "free of repeated keys",
        members,
    )
    return dict(members)


def _parse_settings(document: bytes | str) -> dict:
    try:
        raw_settings = json.loads(document, object_pairs_hook=_reject_duplicate_keys)
    except (json.JSONDecodeError, UnicodeDecodeError) as error:
        raise SettingsError(f"The settings are not JSON: {error}") from error
    return _parse_fields(
        raw_settings,
        "settings",
        elections=_parse_elections,
        aliases=_list_parser(_parse_alias),
        main_parties=_list_parser(_parse_string),
        target_vintage=_parse_year,
        official_period=_parse_year,
        official_layout=_parse_layout,
        yearly_layouts=_year_map_parser(_parse_layout),
        period_layouts=_year_map_parser(_parse_layout),
        coverage=_coverage,
    )


def _apply_layout_overrides(
    layouts: Mapping[int, SheetLayout], overrides: Mapping[int, SheetLayout]
) -> dict:
    """Merge single-year ``overrides`` into ``layouts``, whose entries are effective from their year onward."""
    restored_layouts = {
        period + 1: layouts[max(year for year in layouts if year <= period + 1)]
        for period in overrides
    }
    return {**layouts, **restored_layouts, **overrides}


def _merge_coverage(coverage: Coverage, overrides: dict) -> Coverage:
    return replace(
        coverage,
        **overrides
        | {"states_in": {**coverage.states_in, **overrides.get("states_in", {})}},
    )


@dataclass(frozen=True)
class Settings:
    """Election rules, calendar and party aliases used to read and restate sheets."""

    rules: ElectionRules = ElectionRules()
    calendar: Calendar = Calendar({})
    aliases: AliasRules = ()

    def extended(self, document: bytes | str) -> Settings:
        """Return a copy of these settings merged with a JSON document. All fields are optional.

        ``elections`` maps each vintage to its periods, and ``aliases`` are appended to the existing ones.
        ``yearly_layouts`` apply from their year onward and ``period_layouts`` to that year only. ``coverage`` may
        set any field of ``Coverage``. The remaining fields override those of ``ElectionRules``.
        """
        overrides = _parse_settings(document)
        calendar = Calendar(
            {**self.calendar.vintages, **overrides.pop("elections", {})}
        )
        aliases = [*self.aliases, *overrides.pop("aliases", ())]
        layouts = {**self.rules.yearly_layouts, **overrides.get("yearly_layouts", {})}
        overrides["yearly_layouts"] = _apply_layout_overrides(
            layouts, overrides.pop("period_layouts", {})
        )
        overrides["coverage"] = _merge_coverage(
            self.rules.coverage, overrides.get("coverage", {})
        )
        return Settings(replace(self.rules, **overrides), calendar, aliases)

    @property
    def aliased_parties(self) -> list[str]:
        """The party codes produced by the aliases: each rule's replacement after all later rules are applied."""
        parties: set[str] = set()
        for pattern, replacement in self.aliases:
            parties = {party.replace(pattern, replacement) for party in parties} | {
                replacement
            }
        return sorted(parties)
