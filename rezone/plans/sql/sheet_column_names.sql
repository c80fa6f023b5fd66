-- uses: sheet_headers
WITH renamed AS (
    SELECT *, CASE WHEN slug IN ('wahlkreis', 'nr') THEN 'wahlkreis_nr' WHEN slug = 'gebiet' THEN 'wahlkreis_name' ELSE slug END AS keyed,
           regexp_replace(regexp_replace(keyed, '^waehler', 'waehlende'), 'gehoertzu', 'gehoert_zu') AS spelt,
           regexp_replace(regexp_replace(spelt, 'gueltige_?stimmen', 'gueltige'), '.(erststimmen|zweitstimmen)', '|\1') AS name,
           col_pos = max(col_pos) OVER (PARTITION BY file_id) AS is_last
    FROM sheet_headers
    WHERE origin = 'yearly'
)
SELECT file_id, col_pos, period,
       if(is_last AND contains(name, 'uebrige|zweit'), 'drop', replace(name, '_endgueltig', '')) AS column_name,
       column_name != 'drop' AND NOT contains(column_name, 'vorperiode') AS kept
FROM renamed
