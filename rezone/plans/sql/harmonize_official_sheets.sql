-- uses: sheet_cells, sheet_headers, sheet_vote_columns
WITH cells AS (
    SELECT * FROM sheet_cells LEFT JOIN sheet_headers USING (origin, file_id, period, col_pos)
    WHERE origin = 'official' AND level IS NULL
), lines AS (
    SELECT file_id, line_no, max(value) FILTER (col_pos = 1) AS number, max(cell) FILTER (col_pos = 3) AS zone_name,
           arg_min(value, col_pos) FILTER (slug = 'wahlberechtigte') AS eligible,
           arg_min(value, col_pos) FILTER (slug = 'waehlende') AS voters,
           arg_min(value, col_pos) FILTER (slug = 'gueltig_erststimmen') AS first_valid,
           arg_min(value, col_pos) FILTER (slug = 'gueltig_zweitstimmen') AS second_valid,
           arg_min(value, col_pos) FILTER (slug = 'ungueltig_erststimmen') AS first_invalid,
           arg_min(value, col_pos) FILTER (slug = 'ungueltig_zweitstimmen') AS second_invalid
    FROM cells
    GROUP BY ALL
)
SELECT period, first_id + number - 1 AS target_id, zone_name, ballot, party, value AS votes, eligible, voters,
       if(ballot = 'erststimmen', first_valid, second_valid) AS valid,
       if(ballot = 'erststimmen', first_invalid, second_invalid) AS invalid,
       round_even(1e4 * value / nullif(valid, 0), 0) / 100 AS share
FROM cells JOIN sheet_vote_columns USING (origin, file_id, period, col_pos) JOIN lines USING (file_id, line_no)
WHERE number < 900 AND value > 0
