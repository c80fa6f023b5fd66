-- uses: sheet_zone_lines
WITH lines AS (
    SELECT file_id, count(*) AS zone_lines FROM sheet_zone_lines WHERE kind = 'zone' GROUP BY ALL
), arrived AS (
    SELECT first_source_id, substr(file_name, 4, 4)::INT AS period, count(*) AS files,
           sum(zone_lines) AS lines, max(received_at) AS last_received_at
    FROM result_sheets LEFT JOIN lines USING (file_id)
    WHERE regexp_full_match(file_name, 'btw[0-9]{4}_kerg\.csv')
    GROUP BY ALL
), expected AS (
    SELECT DISTINCT first_source_id, unnest((SELECT list(period) FROM election_calendar)) AS period, true AS listed
    FROM result_sheets
)
SELECT first_source_id, period, coalesce(files, 0) AS sheets, coalesce(lines, 0)::BIGINT AS zone_lines, last_received_at,
       CASE WHEN files IS NULL THEN 'missing' WHEN listed IS NULL THEN 'unexpected' WHEN files > 1 THEN 'repeated'
            WHEN lines IS NULL THEN 'empty' ELSE 'ok' END AS status
FROM expected FULL JOIN arrived USING (first_source_id, period)
