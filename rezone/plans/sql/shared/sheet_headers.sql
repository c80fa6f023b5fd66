-- Every column that has a header, with its printed label and the slug of its joined levels.
-- uses: sheet_cells
WITH stacked AS (
    SELECT origin, file_id, period, col_pos, max(cell) FILTER (level = 1) AS top,
           max(cell) FILTER (level = 2) AS middle, max(cell) FILTER (level = 3) AS bottom
    FROM sheet_cells
    WHERE level IS NOT NULL
    GROUP BY ALL
), patched AS (
    SELECT * REPLACE (if(period = 1949 AND row_number() OVER sheet = 4, 'zweitstimmen', middle) AS middle)
    FROM stacked
    WINDOW sheet AS (PARTITION BY origin, file_id ORDER BY col_pos)
), filled AS (
    SELECT * REPLACE (if(origin = 'yearly', last_value(top IGNORE NULLS) OVER sheet, top) AS top,
                      if(origin = 'yearly', last_value(middle IGNORE NULLS) OVER sheet, middle) AS middle)
    FROM patched
    WINDOW sheet AS (PARTITION BY origin, file_id ORDER BY col_pos)
), spelt AS (
    SELECT *, regexp_replace(concat_ws('_', top, middle, bottom), '([A-Z])[\s\pZ]', '\1', 'g') AS title,
           lower(if(origin = 'official', split_part(title, ' (', 1), title)) AS small,
           translate(small, '| àáâãåçèéêëìíîïñòóôõøùúûýÿ', '__aaaaaceeeeiiiinooooouuuyy') AS plain,
           replace(replace(replace(replace(replace(plain, 'ä', 'ae'), 'ö', 'oe'), 'ü', 'ue'), 'ß', 'ss'), 'æ', 'ae') AS long
    FROM filled
)
SELECT origin, file_id, period, col_pos, top AS label,
       trim(regexp_replace(regexp_replace(long, '[^a-z0-9_\s\v]', '', 'g'), '_+', '_', 'g'), '_') AS slug
FROM spelt
