"""Tests for parsing and validating settings files."""

import json
from dataclasses import asdict

import pytest

from rezone.rules import YEARLY_LAYOUTS, SheetLayout
from rezone.settings import Settings, SettingsError

LAYOUT = {"encoding": "utf-8", "preamble_lines": 0, "header_rows": 2}

# Synthetic test cases, each with a single error.
MALFORMED_SETTINGS = [
    "",
    "[]",
    '{"aliases": [], "aliases": []}',
    {"election": {}},
    {"elections": {"soon": [1985]}},
    {"elections": {"1985": 1985}},
    {"elections": {"1985": ["1985"]}},
    {"elections": {"1980": [1985], "1985": [1985]}},
    {"aliases": ["ab"]},
    {"aliases": [["", "a"]]},
    {"aliases": [["a", "b", "c"]]},
    {"official_period": True},
    {"official_period": 20210},
    {"main_parties": "anker"},
    {"official_layout": {"encoding": "utf-8"}},
    {"period_layouts": {"1985": LAYOUT | {"encoding": "utf-16"}}},
    {"yearly_layouts": {"1985": LAYOUT | {"header_rows": 0}}},
    {"coverage": {"states_in": {"1985": [1]}}},
    {"coverage": {"joined_in": ["10"]}},
]


@pytest.mark.parametrize("stated", MALFORMED_SETTINGS, ids=str)
def test_malformed_settings_are_rejected(stated):
    with pytest.raises(SettingsError):
        Settings().extended(stated if isinstance(stated, str) else json.dumps(stated))


def test_period_layout_override_does_not_affect_later_periods():
    layouts = (
        Settings()
        .extended(json.dumps({"period_layouts": {"1985": LAYOUT}}))
        .rules.yearly_layouts
    )
    assert layouts == YEARLY_LAYOUTS | {
        1985: SheetLayout(**LAYOUT),
        1986: YEARLY_LAYOUTS[0],
    }


def test_rules_round_trip_through_json():
    overrides = {
        "period_layouts": {"1985": LAYOUT},
        "coverage": {"states_in": {"1985": ["01"]}},
        "official_period": 2017,
    }
    rules = Settings().extended(json.dumps(overrides)).rules
    assert Settings().extended(json.dumps(asdict(rules))).rules == rules


def test_alias_replacement_is_rewritten_only_by_later_rules():
    aliases = [
        ("nord", "sued"),
        ("fk", "kompass"),
        ("kompass", "nadel"),
        ("np", "nord"),
    ]
    assert Settings(aliases=aliases).aliased_parties == ["nadel", "nord", "sued"]
