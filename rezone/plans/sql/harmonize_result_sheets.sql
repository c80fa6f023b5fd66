-- uses: sheet_cells, sheet_zone_lines, sheet_column_names, sheet_vote_columns
WITH counts AS (
    SELECT origin, file_id, line_no, col_pos, z.period, source_id, column_name, value
    FROM sheet_zone_lines z
    JOIN sheet_cells USING (file_id, line_no)
    JOIN sheet_column_names USING (file_id, col_pos)
    WHERE origin = 'yearly' AND kind = 'zone' AND kept AND col_pos >= 4 AND value IS NOT NULL
), votes AS (
    SELECT period, source_id, ballot, party, sum(value)::BIGINT AS votes
    FROM counts JOIN sheet_vote_columns USING (origin, file_id, col_pos, period)
    WHERE value > 0
    GROUP BY ALL
), first_lines AS (
    SELECT * FROM sheet_zone_lines WHERE kind = 'zone'
    QUALIFY row_number() OVER (PARTITION BY period, source_id ORDER BY file_id, line_no) = 1
), by_name AS (
    SELECT file_id, line_no, map(list(column_name), list(value)) AS cell
    FROM (SELECT file_id, line_no, column_name, arg_min(value, col_pos) AS value FROM counts GROUP BY ALL)
    GROUP BY ALL
)
SELECT period, source_id, zone_name, ballot, party, votes,
       coalesce(cell['wahlberechtigte|' || ballot], cell['wahlberechtigte_name'],
                cell['wahlberechtigte|erststimmen'], cell['wahlberechtigte|zweitstimmen']) AS eligible,
       coalesce(cell['waehlende|' || ballot], cell['waehlende_name'],
                cell['waehlende|erststimmen'], cell['waehlende|zweitstimmen']) AS voters,
       cell['gueltige|' || ballot] AS valid, cell['ungueltige|' || ballot] AS invalid,
       round_even(1e4 * votes / nullif(valid, 0), 0) / 100 AS share
FROM votes JOIN first_lines USING (period, source_id) LEFT JOIN by_name USING (file_id, line_no)
