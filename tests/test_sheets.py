"""Tests for parsing raw and wide result tables. The sheets are synthetic, and some are deliberately malformed."""

import pytest

from rezone.catalog import JOBS
from rezone.operators import headers
from rezone.operators.harmonize import harmonize_results, merge_repeated_lines
from rezone.operators.headers import name_yearly_columns
from rezone.operators.wide import harmonize_wide
from rezone.presets import FEDERAL_ALIASES
from rezone.rules import TOTALS
from rezone.sources.sheets import (
    scan_mixed_encoding,
    scan_typed_body,
    scan_yearly_sheets,
)
from tests.support import assert_same_table, run_reference_query, rows

THREE_LEVEL_HEADER_SHEET = """\n\n\n\n
Nr;Gebiet;gehört zu;Gültige;;;;DIE LINKE;;;
;;;Erststimmen;;Zweitstimmen;;Erststimmen;;Zweitstimmen;
;;;Endgültig;Vorperiode;Endgültig;Vorperiode;Endgültig;Vorperiode;Endgültig;Vorperiode
1;Nord;1;100;7;200;7;10;7;50;7
2;Ohne Land;;100;7;200;7;10;7;50;7
1;Küstenland;99;200;7;400;7;20;7;100;7
99;Bundesgebiet;;200;7;400;7;20;7;100;7
"""
SINGLE_BALLOT_SHEET = """\n\n\n\n
Wahlkreis;;Land;;Wahlberechtigte;Gültige Stimmen;C D U;CSU;Übrige
Nr;Name;;;;;;;
1;NORD;X;5;1000;800;1;;3
1;WIEDERHOLT;X;5;1;1;x;2;3
901;SUMME;X;5;1000;800;1;2;6
"""


@pytest.fixture
def files(spark):
    def build_files_df(**contents):
        file_rows = [
            (n, f"{name}_kerg.csv", 11, content)
            for n, (name, content) in enumerate(contents.items())
        ]
        return spark.createDataFrame(
            file_rows,
            "file_id bigint, file_name string, first_source_id bigint, content binary",
        )

    return build_files_df


def test_each_period_has_its_own_encoding(files):
    sheets_df = files(
        btw1990=b"\x80\x96\x81\xe4",
        btw1994=b"\x80\xe4",
        btw2017=b"\xef\xbb\xbf\xc3\xa4\xe4!",
        btw17=b"x",
    )
    decoded = rows(
        scan_mixed_encoding(scan_yearly_sheets(sheets_df)), "period", "lines"
    )
    assert decoded == [(1990, ["€–�ä"]), (1994, ["\x80ä"]), (2017, ["ä�!"])]


def test_keeps_empty_lines_and_ignores_trailing_newline(files):
    sheets_df = files(
        btw1949=b"", btw1953=b"\n", btw1957=b"a\r\n\r\nb", btw1961=b" a\rb \n\n"
    )
    assert [
        lines
        for _, lines in rows(
            scan_mixed_encoding(scan_yearly_sheets(sheets_df)), "period", "lines"
        )
    ] == [
        [],
        [""],
        ["a", "", "b"],
        [" a\rb ", ""],
    ]


def test_quoted_cells_may_contain_delimiters_and_quotes(files):
    body_df = scan_typed_body(
        scan_yearly_sheets(files(btw1953=b"\n" * 7 + b'x;1\n" 4 ";"a;""b""";"";5"6;'))
    )
    assert rows(body_df, "line_no", "number", "cells") == [
        (9, 4, [" 4 ", 'a;"b"', "", '5"6', ""])
    ]


def test_single_ballot_header_is_patched_and_empty_columns_preserve_positions(files):
    sheets_df = name_yearly_columns(
        scan_yearly_sheets(files(btw1949=SINGLE_BALLOT_SHEET.encode("cp1252")))
    )
    assert [
        (column.col_pos, column.column_name) for column in sheets_df.first().header
    ] == [
        (1, "wahlkreis_nr"),
        (2, "wahlkreis_name"),
        (3, "land_name"),
        (5, "wahlberechtigte|zweitstimmen"),
        (6, "gueltige|zweitstimmen"),
        (7, "cdu|zweitstimmen"),
        (8, "csu|zweitstimmen"),
        (9, "drop"),
    ]


@pytest.mark.parametrize("parts, broadcast_bytes", [(1, 0), (100, 2**20), (100, 0)])
def test_keeps_only_final_zone_counts_and_sums_duplicate_rows(
    files, monkeypatch, parts, broadcast_bytes
):
    monkeypatch.setattr(headers, "parts_of", lambda _: parts)
    monkeypatch.setattr(headers, "MAX_BROADCAST_BYTES", broadcast_bytes)
    sheets_df = files(
        btw1949=SINGLE_BALLOT_SHEET.encode("cp1252"),
        btw2017=THREE_LEVEL_HEADER_SHEET.encode(),
    )
    assert rows(harmonize_results(sheets_df, FEDERAL_ALIASES)) == [
        (1949, 11, "Nord", "zweitstimmen", "union", 3, 1000, None, 800, None, 0.38),
        (2017, 11, "Nord", "erststimmen", "linke", 10, None, None, 100, None, 10.0),
        (2017, 11, "Nord", "zweitstimmen", "linke", 50, None, None, 200, None, 25.0),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "sheet_column_names",
        "harmonize_result_sheets",
        "harmonize_official_sheets",
        "quarantine_bad_cells",
        "reconcile_sheet_totals",
        "extend_party_glossary",
    ],
)
def test_header_deduplication_preserves_results(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(headers, "parts_of", lambda _: 100)
    assert_same_table(
        JOBS[name](spark, awkward_dir).toArrow(), run_reference_query(awkward_dir, name)
    )


def test_heavily_duplicated_zone_is_merged_into_one_tally(spark):
    lines_df = spark.range(3_000).selectExpr(
        *(
            "id AS file_id",
            "8 AS line_no",
            "1990 AS period",
            "if(id % 3 = 0, 0, id) AS source_id",
            "'b' AS ballot",
        ),
        *(f"id AS {name}" for name in ("zone_name", *TOTALS)),
        "slice(array(('a' AS party, 2L AS votes)), 1, int(id > 1)) AS party_votes",
    )
    merged = rows(merge_repeated_lines(lines_df), "source_id", "valid", "party_votes")
    assert len(merged) == 2_000 and merged[:2] == [
        (0, 0, [("a", 1_998)]),
        (2, 2, [("a", 2)]),
    ]


def test_wide_tables_with_different_schemas_unpivot_to_one_long_table(spark):
    key_columns = ["period", "wahlkreis_nr", "wahlkreis_name"]
    old_layout_df = spark.createDataFrame(
        [
            (1953, "1", "SÜD ", "900", "800", "400", "50", "x"),
            (1953, "901", "SUMME", "900", "800", "400", "50", "0"),
        ],
        [
            *key_columns,
            "wahlberechtigte_name",
            *(f"{label}|zweitstimmen" for label in ("gueltige", "cdu", "csu", "spd")),
        ],
    )
    new_layout_df = spark.createDataFrame(
        [
            (2017, 1, "Nord", "1", 300, 10, 7),
            (2017, 1, "Land", "99", 300, 10, 7),
            (2017, 2, "Ohne", None, 300, 10, 7),
        ],
        [
            *key_columns,
            "gehoert_zu",
            "waehlende|zweitstimmen",
            "pds|erststimmen_endgueltig",
            "pds|erststimmen_vorperiode",
        ],
    )
    assert rows(harmonize_wide([old_layout_df, new_layout_df], FEDERAL_ALIASES)) == [
        (1953, 1, "Süd", "zweitstimmen", "union", 450, 900, None, 800, None, 56.25),
        (2017, 1, "Nord", "erststimmen", "linke", 10, None, 300, None, None, None),
    ]
