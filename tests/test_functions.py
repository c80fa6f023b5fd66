"""Tests for text, rounding, calendar and literal expressions."""

import pytest
from pyspark.sql.functions import col

from rezone.functions import numeric, text
from rezone.functions.calendar import Calendar, latest_year_as_of, state_voted
from rezone.functions.literals import sql_literal
from rezone.operators.headers import official_column_name, yearly_column_name
from rezone.presets import FEDERAL_ALIASES


@pytest.fixture
def evaluate(spark):
    """Return a helper that checks an expression over column ``v`` against an {input: expected} mapping."""

    def check(expression, cases, data_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"v {data_type}"
        )
        assert [row[0] for row in input_df.select(expression).collect()] == list(
            cases.values()
        )

    return check


def test_slugs(evaluate):
    cases = {
        "Große Bürger-Liste": "grosse_buergerliste",
        "Café – 5%": "cafe_5",
        " a|b € ": "_a_b_",
        "ÆØ": "aeo",
    }
    evaluate(text.slugify("v"), cases | {"ü": "u", "a\tb": "a\tb", "": "", None: None})


def test_search_slugs_mark_digraphs(evaluate):
    evaluate(text.slugify("v", mark_digraphs=True), {"Öl": "o|el", "Maß|Æ": "mas|s_ae"})


def test_zone_names_are_title_cased(evaluate):
    cases = {
        "NORD-WEST (STADT) II": "Nord-West (Stadt) Ii",
        " süd ": "Süd",
        "3ER O'HARA": "3er O'Hara",
    }
    evaluate(text.clean_zone_name("v"), cases | {"MÜLL": "Müll", "": "", None: None})


def test_earlier_alias_shadows_later_longer_alias(evaluate):
    cases = {
        "cdu": "union",
        "pds": "linke",
        "bp": "bp",
        "csus": "unions",
        "pdsll": "linkell",
    }
    evaluate(text.canonical_party("v", FEDERAL_ALIASES), cases)
    evaluate(
        text.count_matching_rules("v", FEDERAL_ALIASES),
        {"bp": 0, "csus": 1, "cducsu": 2},
    )


def test_whole_code_aliases(evaluate):
    evaluate(
        text.canonical_party("v", FEDERAL_ALIASES, whole_code=True),
        {"csus": "union", "pdsll": "pdsll"},
    )


def test_thousands_of_aliases_apply_in_order(evaluate):
    evaluate(
        text.canonical_party("v", [(f"<{n}>", f"<{n + 1}>") for n in range(2_000)]),
        {"<0>": "<2000>"},
    )


def test_header_rules_replace_first_match_only(evaluate):
    cases = {
        "A_Erststimmen_Zweitstimmen": "a|erststimmen_zweitstimmen",
        "Nr": "wahlkreis_nr",
        "Nr_x": "nr_x",
    }
    evaluate(
        yearly_column_name(col("v")),
        cases | {"Ungültige Stimmen_Zweitstimmen": "ungueltige|zweitstimmen"},
    )
    evaluate(
        official_column_name(col("v")),
        {"Wahlberechtigte (gesamt) x": "wahlberechtigte"},
    )


def test_shares_round_half_even(evaluate):
    evaluate(
        numeric.share_percent("v", "800"),
        {1: 0.12, 3: 0.38, 800: 100.0, None: None},
        "bigint",
    )
    evaluate(numeric.share_percent("5", "v"), {0: None, None: None}, "bigint")
    evaluate(
        numeric.estimated_share("v", "800"),
        {1.0000000001: 0.12, 2.9999999999: 0.38},
        "double",
    )


def test_rounding_removes_floating_point_error_before_truncation(evaluate):
    cases = {0.9999999999999999: 1, 0.999: 0, 123456789012345.0: 123456789012345}
    evaluate(numeric.round_six_decimals("v").cast("bigint"), cases, "double")


def test_weights_are_formatted_without_trailing_zeros(evaluate):
    cases = {n / 100: f"{n / 100:g}" for n in range(101)} | {
        0.001: "0",
        0.125: "0.12",
        0.999: "1",
    }
    evaluate(numeric.format_weight("v"), cases, "double")


def test_calendar_lookups(evaluate):
    calendar = Calendar({1949: 1949, 1953: 1949, 1990: 1990})
    evaluate(calendar.vintage_of("v"), {1953: 1949, 1995: 1995}, "int")
    evaluate(
        calendar.periods_of("v"), {1949: [1949, 1953], 1953: [], 1995: [1995]}, "int"
    )
    evaluate(calendar.predecessor("v"), {1949: None, 1990: 1953, 1995: None}, "int")
    evaluate(
        latest_year_as_of([1949, 1990], "v"),
        {1948: None, 1989: 1949, 1990: 1990},
        "int",
    )


@pytest.mark.parametrize(
    "period, voting",
    [
        (1953, {"09"}),
        (1957, {"09", "10"}),
        (1987, {"09", "10"}),
        (1990, {"09", "10", "11", None}),
    ],
)
def test_states_are_included_from_their_first_election(evaluate, period, voting):
    evaluate(
        state_voted(str(period), "v"),
        {state: state in voting for state in ("09", "10", "11", None)},
    )


def test_sql_literal_escapes_quotes_backslashes_and_variable_substitution(spark):
    values = ["it's", "a\\b\\", "${spark.app.name}", "\\u0041", "two\nlines", "%_"]
    assert spark.range(1).selectExpr(sql_literal(values)).first()[0] == values
