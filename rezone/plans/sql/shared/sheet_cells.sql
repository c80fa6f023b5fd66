-- Every non-empty cell below the preamble. Header cells have a level, and integers a value.
-- uses: sheet_lines
WITH split AS (
    SELECT *, regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1) AS parts
    FROM sheet_lines
    WHERE line_no > preamble
), parts AS (
    SELECT origin, file_id, first_id, period, line_no,
           CASE WHEN line_no <= preamble + header_rows THEN line_no - preamble END AS level,
           generate_subscripts(parts, 1)::INT AS col_pos, unnest(parts) AS part
    FROM split
), cells AS (
    SELECT * EXCLUDE (part),
           if(regexp_full_match(part, '"(?:[^"]|"")*"'), replace(part[2:-2], '""', '"'), part) AS cell
    FROM parts
)
SELECT *, CASE WHEN regexp_full_match(cell, ' *-?[0-9]{1,9} *') THEN trim(cell)::BIGINT END AS value
FROM cells
WHERE cell != ''
