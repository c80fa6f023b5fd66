-- uses: sheet_cells
WITH lines AS (
    SELECT file_id, line_no, period, first_id, max(value) FILTER (col_pos = 1) AS number,
           string_split(regexp_replace(max(cell) FILTER (col_pos = 2), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS letters,
           max(cell) FILTER (col_pos = 3) AS parent
    FROM sheet_cells
    WHERE origin = 'yearly' AND level IS NULL
    GROUP BY ALL
), named AS (
    SELECT *, array_to_string(list_transform(
        letters, lambda letter, i: if(i > 1 AND regexp_matches(letters[i - 1], '[\pL\p{Nd}\pM]'), lower(letter), upper(letter))
    ), '') AS zone_name
    FROM lines
    WHERE number IS NOT NULL
)
SELECT file_id, line_no, period,
       CASE WHEN period < 2017 THEN number
            WHEN parent = '99' OR zone_name = 'Bundesgebiet' THEN number + 900
            WHEN parent IS NOT NULL AND zone_name IS NOT NULL THEN number
       END::INT AS zone_no,
       zone_name,
       CASE WHEN zone_no < 900 THEN 'zone' WHEN zone_no >= 900 THEN 'subtotal' ELSE 'orphan' END AS kind,
       CASE WHEN zone_no < 900 THEN first_id + zone_no - 1 END AS source_id
FROM named
