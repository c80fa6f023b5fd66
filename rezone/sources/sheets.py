"""Decode raw result sheets and split them into header and body.

Each sheet covers one district and arrives as a single row of binary content. Lines and cells are
parsed within that row, so sheets can be processed in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import fields

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, regexp_extract

from rezone.functions.delimited import (
    count_sql,
    decode_text,
    line_range_sql,
    split_cells_sql,
    split_lines,
)
from rezone.functions.literals import sql_literal
from rezone.rules import (
    OFFICIAL_LAYOUT,
    OFFICIAL_PERIOD,
    YEARLY_LAYOUTS,
    YEARLY_SHEET_PATTERN,
    SheetLayout,
)

LAYOUT_COLUMNS = tuple(field.name for field in fields(SheetLayout))


def _with_layout(files: DataFrame, layouts: Mapping[int, SheetLayout]) -> DataFrame:
    """Add the layout columns for each file's period and use them to extract ``header_bytes``."""

    def layout_field_sql(name: str) -> str:
        newest_first = sorted(layouts.items(), reverse=True)
        cases = (
            f"WHEN period >= {year} THEN {sql_literal(getattr(layout, name))}"
            for year, layout in newest_first
        )
        return f"CASE {' '.join(cases)} END AS {name}"

    header_sql = line_range_sql("content", "preamble_lines", "header_rows")
    return files.selectExpr("*", *map(layout_field_sql, LAYOUT_COLUMNS)).selectExpr(
        "*", f"{header_sql} AS header_bytes"
    )


def with_period(
    files: DataFrame, name_pattern: str = YEARLY_SHEET_PATTERN
) -> DataFrame:
    """Extract ``period`` from ``file_name`` using the pattern's first capture group; null if there is no match."""
    return files.withColumn(
        "period", regexp_extract("file_name", name_pattern, 1).try_cast("int")
    )


def scan_yearly_sheets(
    files: DataFrame, layouts: Mapping[int, SheetLayout] = YEARLY_LAYOUTS
) -> DataFrame:
    """Filter ``files`` to the yearly sheets and add the ``period`` and layout columns."""
    return _with_layout(with_period(files).where("period IS NOT NULL"), layouts)


def scan_official_sheets(
    files: DataFrame,
    layout: SheetLayout = OFFICIAL_LAYOUT,
    period: int = OFFICIAL_PERIOD,
) -> DataFrame:
    """Add the ``period`` and layout columns to the official sheets."""
    return _with_layout(files.withColumn("period", lit(period)), {period: layout})


def scan_mixed_encoding(
    sheets: DataFrame, content_column: str = "content"
) -> DataFrame:
    """Decode a binary column using each sheet's ``encoding`` and split it into ``lines``."""
    decoded = sheets.withColumn("lines", decode_text(content_column, "encoding"))
    return decoded.withColumn("lines", split_lines("lines"))


def scan_header_block(sheets: DataFrame) -> DataFrame:
    """Add a ``header`` column containing each sheet's header rows as arrays of cells."""
    header_sql = f"transform(lines, line -> {split_cells_sql('line')})"
    return scan_mixed_encoding(sheets, "header_bytes").selectExpr(
        "* EXCEPT (lines)", f"{header_sql} AS header"
    )


def scan_lines(sheets: DataFrame) -> DataFrame:
    """Explode each sheet into one row per decoded ``line``, with a 1-based ``line_no``."""
    return (
        scan_mixed_encoding(sheets)
        .selectExpr("* EXCEPT (lines)", "posexplode_outer(lines) AS (above, line)")
        .where("line IS NOT NULL")
        .selectExpr("* EXCEPT (above)", "above + 1 AS line_no")
    )


def scan_typed_body(sheets: DataFrame) -> DataFrame:
    """Return one row per numbered line after the header, with its ``line_no``, ``number`` and ``cells``.

    Lines that do not start with an integer, such as separators and footnotes, are dropped.
    """
    body_start_sql = "(preamble_lines + header_rows + 1)"
    line_sql = (
        f"({body_start_sql} + below AS line_no, {split_cells_sql('line')} AS cells)"
    )
    body_sql = f"transform(slice(lines, {body_start_sql}, size(lines)), (line, below) -> {line_sql})"
    return (
        scan_mixed_encoding(sheets)
        .selectExpr("* EXCEPT (lines)", f"inline({body_sql})")
        .selectExpr("*", f"int({count_sql(1)}) AS number")
        .where("number IS NOT NULL")
    )
