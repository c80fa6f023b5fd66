"""Parse the raw bytes of a ``;``-delimited file into lines, cells and integers.

Spark's CSV reader skips blank lines, provides no line numbers and requires a single encoding and
schema per read. Result sheets fit none of these constraints, so they are parsed with SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from rezone.functions.literals import sql_literal

ENCODINGS = ("utf-8", "iso-8859-1", "windows-1252")

# Spark has no windows-1252 decoder. The encoding differs from iso-8859-1 only in these bytes.
_WINDOWS_BYTES = bytes(range(0x80, 0xA0))

# Match one cell and its trailing delimiter. A cell is either quoted (inner quotes doubled) or unquoted.
_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'
_CELL_PATTERN = rf"({_QUOTED_CELL_PATTERN}|[^;]*+);"


def decode_text(content: str, encoding: str) -> Column:
    """Decode a binary column as utf-8, iso-8859-1 or windows-1252, according to the ``encoding`` column.

    Strips the byte-order mark and replaces undecodable bytes with U+FFFD, so malformed files do not fail the job.
    """
    body = f"if(startswith({content}, X'EFBBBF'), substring({content}, 4), {content})"
    latin1_chars = sql_literal(_WINDOWS_BYTES.decode("iso-8859-1"))
    cp1252_chars = sql_literal(_WINDOWS_BYTES.decode("windows-1252", errors="replace"))
    return expr(f"""
        CASE {encoding}
            WHEN 'utf-8' THEN make_valid_utf8(string({body}))
            WHEN 'iso-8859-1' THEN decode({body}, 'iso-8859-1')
            WHEN 'windows-1252' THEN translate(decode({body}, 'iso-8859-1'), {latin1_chars}, {cp1252_chars})
            ELSE raise_error(concat('Unsupported encoding: ', {encoding}))
        END""")


def line_range_sql(content: str, offset: str, count: str) -> str:
    """Return SQL for the bytes of ``count`` lines after skipping ``offset`` lines.

    All three supported encodings use the same bytes for line endings.
    """
    start = rf"octet_length(substring_index(string({content}), '\n', {offset}))"
    end = rf"octet_length(substring_index(string({content}), '\n', {offset} + {count}))"
    return f"if({offset} = 0, substring({content}, 1, {end} + 1), substring({content}, {start} + 2, {end} - {start}))"


def split_lines(text: str) -> Column:
    """Split text on LF or CRLF. A trailing newline does not produce an extra empty line."""
    lines = rf"split(replace({text}, '\r\n', '\n'), '\n')"
    return expr(
        rf"slice({lines}, 1, size({lines}) - int({text} = '' OR endswith({text}, '\n')))"
    )


def split_cells_sql(line: str) -> str:
    """Return SQL that splits a line into unquoted cells. Empty cells remain empty strings."""
    is_quoted = f"""startswith(raw, '"') AND raw RLIKE {sql_literal(f"^{_QUOTED_CELL_PATTERN}$")}"""
    return f"""if(
        contains({line}, '"'),
        transform(
            regexp_extract_all(concat({line}, ';'), {sql_literal(_CELL_PATTERN)}),
            raw -> if({is_quoted}, replace(substring(raw, 2, length(raw) - 2), '""', '"'), raw)),
        split({line}, ';'))"""


def cell_sql(position: str | int) -> str:
    """Return SQL for the element of ``cells`` at a 1-based position; null if it is empty or missing."""
    return f"nullif(try_element_at(cells, {position}), '')"


def integer_sql(cell: str) -> str:
    """Return SQL that parses a cell as an integer (optional minus, 1 to 9 digits); null if it is invalid."""
    return rf"if({cell} RLIKE r'\A *-?[0-9]{{1,9}} *\z', bigint({cell}), NULL)"


def count_sql(position: str | int) -> str:
    """Return SQL for the integer at a 1-based position in ``cells``; null if it is missing or invalid."""
    return integer_sql(f"try_element_at(cells, {position})")
