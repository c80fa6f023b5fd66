-- The columns that hold votes, with their ballot and their party after all alias rules.
-- uses: sheet_headers, sheet_column_names, ordered_aliases
WITH RECURSIVE named AS (
    SELECT origin, file_id, col_pos, h.period, label,
           regexp_extract(column_name, '^(.*)\|(erststimmen|zweitstimmen)$', ['code', 'ballot']) AS name
    FROM sheet_headers h JOIN sheet_column_names USING (file_id, col_pos)
    WHERE origin = 'yearly' AND kept
    UNION ALL
    SELECT origin, file_id, col_pos, period, label,
           regexp_extract(slug, '^(.*)_(erststimmen|zweitstimmen)$', ['code', 'ballot'])
    FROM sheet_headers
    WHERE origin = 'official'
), rewritten AS (
    SELECT DISTINCT name.code AS code, name.code AS party, 0::BIGINT AS done FROM named
    UNION ALL
    SELECT code, replace(party, pattern, replacement), step FROM rewritten JOIN ordered_aliases ON step = done + 1
)
SELECT origin, file_id, col_pos, period, label, name.ballot AS ballot, party
FROM named JOIN rewritten ON code = name.code AND done = (SELECT count(*) FROM ordered_aliases)
WHERE col_pos >= 4 AND name.ballot != '' AND CASE origin
    WHEN 'yearly' THEN code NOT IN ('wahlberechtigte', 'waehlende', 'gueltige', 'ungueltige')
    ELSE code NOT IN ('gueltig', 'ungueltig') AND NOT regexp_matches(code, '^(wahlberechtigte|waehlende)')
END
