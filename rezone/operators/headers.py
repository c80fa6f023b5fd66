"""Derive one canonical name per column from a sheet's multi-row header.

Each header is stored as an array with one element per column, so naming requires no shuffle.
The header levels are ``label`` (a total or a party), ``ballot`` and ``stage`` (final or
previous-period figures).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    btrim,
    concat_ws,
    expr,
    lit,
    regexp_replace,
    substring_index,
    transform,
)

from rezone import rules
from rezone.functions.literals import sql_literal
from rezone.functions.text import rewrite_first_matches, slugify
from rezone.runtime import (
    fits_in_bytes,
    materialize,
    parts_of,
    repartition_if_small,
    estimate_num_tasks,
)
from rezone.sources.sheets import LAYOUT_COLUMNS, scan_header_block

HEADER_LEVELS = ("label", "ballot", "stage")

# Count and size limits for resolving distinct headers once and broadcasting them.
MAX_BROADCAST_HEADERS = 20_000
MAX_BROADCAST_BYTES = 64 * 2**20


def resolve_headers(
    sheets: DataFrame, resolver: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add the columns that ``resolver`` derives from each sheet's header.

    Resolving names costs more than reading a short sheet body, and districts often share a header. If a
    large archive has few distinct headers, each is resolved once and broadcast. Otherwise, and for
    streaming input, headers are resolved row by row. Sheets are never shuffled by header.
    """
    if sheets.isStreaming:
        return resolver(sheets)
    if parts_of(sheets) > 1:
        join_keys = ["period", "header_bytes"]
        headers = materialize(sheets.select(*join_keys, *LAYOUT_COLUMNS).distinct())
        if (num_headers := headers.count()) <= MAX_BROADCAST_HEADERS:
            resolved = resolver(
                headers.repartition(min(estimate_num_tasks(sheets), num_headers + 1))
            ).drop(*LAYOUT_COLUMNS)
            if fits_in_bytes(resolved := materialize(resolved), MAX_BROADCAST_BYTES):
                return repartition_if_small(sheets).join(broadcast(resolved), join_keys)
    return resolver(repartition_if_small(sheets))


def _update_header(sheets: DataFrame, expression: str) -> DataFrame:
    return sheets.withColumn("header", expr(expression))


def transpose_header(sheets: DataFrame) -> DataFrame:
    """Transpose ``header`` from rows of cells to one struct per column, with ``col_pos`` and the three levels."""
    rows_sql = ", ".join(
        f"coalesce(get(header, {row}), array())" for row in range(len(HEADER_LEVELS))
    )
    levels_sql = ", ".join(
        f"nullif(cells['{row}'], '') AS {level}"
        for row, level in enumerate(HEADER_LEVELS)
    )
    return _update_header(
        sheets,
        f"transform(arrays_zip({rows_sql}), (cells, i) -> struct(i + 1 AS col_pos, {levels_sql}))",
    )


def drop_empty_columns(sheets: DataFrame) -> DataFrame:
    """Drop columns that are empty at every header level. The remaining columns keep their ``col_pos``."""
    return _update_header(
        sheets, "filter(header, c -> coalesce(c.label, c.ballot, c.stage) IS NOT NULL)"
    )


def patch_by_position(
    sheets: DataFrame, period: int, position: int, ballot: str
) -> DataFrame:
    """For sheets in ``period``, override the ballot at a 1-based ``position`` among the remaining columns."""
    ballot_sql = (
        f"if(period = {period} AND i + 1 = {position}, {sql_literal(ballot)}, c.ballot)"
    )
    return _update_header(
        sheets,
        f"transform(header, (c, i) -> (c.col_pos, c.label, {ballot_sql} AS ballot, c.stage))",
    )


def fill_from_left(sheets: DataFrame) -> DataFrame:
    """Forward-fill labels and ballots independently across merged cells, from left to right."""
    return _update_header(
        sheets,
        """aggregate(header, slice(header, 1, 0), (filled, c) -> array_append(filled, (
            c.col_pos,
            coalesce(c.label, try_element_at(filled, -1).label) AS label,
            coalesce(c.ballot, try_element_at(filled, -1).ballot) AS ballot,
            c.stage)))""",
    )


def join_header_levels(column: Column) -> Column:
    """Join a column's non-empty header levels with ``_`` and remove whitespace after capital letters."""
    joined = concat_ws("_", *(column[level] for level in HEADER_LEVELS))
    return regexp_replace(joined, r"(?U)(?<=[A-Z])\s", "")


def _to_identifier(title: Column) -> Column:
    return btrim(slugify(title), lit("_"))


def yearly_column_name(title: Column) -> Column:
    """The canonical name of a yearly sheet's column, such as ``gueltige|zweitstimmen``."""
    return rewrite_first_matches(_to_identifier(title), rules.YEARLY_NAME_RULES)


def official_column_name(title: Column) -> Column:
    """Return the canonical name of an official sheet's column, truncating the title at any parenthesized note."""
    return _to_identifier(substring_index(title, " (", 1))


def _with_column_names(
    sheets: DataFrame, naming: Callable[[Column], Column]
) -> DataFrame:
    def add_column_name(column: Column) -> Column:
        return column.withField("column_name", naming(join_header_levels(column)))

    return sheets.withColumn("header", transform("header", add_column_name))


def mark_unused_columns(sheets: DataFrame) -> DataFrame:
    """Finalize a yearly sheet's column names and add a ``kept`` flag that is false for unused columns."""
    is_trailing_sql = f"i + 1 = size(header) AND contains(c.column_name, {sql_literal(rules.LAST_COLUMN_MARKER)})"
    name_sql = f"if({is_trailing_sql}, 'drop', replace(c.column_name, {sql_literal(rules.FINAL_MARKER)}))"
    is_used_sql = f"{name_sql} != 'drop' AND NOT contains({name_sql}, {sql_literal(rules.PREVIOUS_PERIOD_MARKER)})"
    return _update_header(
        sheets,
        f"transform(header, (c, i) -> (c.col_pos, c.label, {name_sql} AS column_name, {is_used_sql} AS kept))",
    )


def name_yearly_columns(sheets: DataFrame) -> DataFrame:
    """Add a ``header`` array with each column's ``col_pos``, raw ``label``, ``column_name`` and ``kept`` flag."""
    return (
        sheets.transform(scan_header_block)
        .transform(transpose_header)
        .transform(drop_empty_columns)
        .transform(
            patch_by_position,
            rules.SINGLE_BALLOT_PERIOD,
            rules.FIRST_COUNT_COLUMN,
            rules.SECOND_BALLOT,
        )
        .transform(fill_from_left)
        .transform(_with_column_names, yearly_column_name)
        .transform(mark_unused_columns)
    )


def name_official_columns(sheets: DataFrame) -> DataFrame:
    """Like :func:`name_yearly_columns`, for sheets in which every column has its own label."""
    named_sheets = (
        sheets.transform(scan_header_block)
        .transform(transpose_header)
        .transform(drop_empty_columns)
        .transform(_with_column_names, official_column_name)
    )
    return _update_header(
        named_sheets,
        "transform(header, c -> (c.col_pos, c.label, c.column_name, true AS kept))",
    )


def keep_count_columns(sheets: DataFrame) -> DataFrame:
    """Filter a resolved ``header`` to the count columns flagged as ``kept``."""
    return _update_header(
        sheets,
        f"filter(header, c -> c.kept AND c.col_pos >= {rules.FIRST_COUNT_COLUMN})",
    )
