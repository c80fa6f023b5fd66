-- uses: sheet_zone_lines
WITH listed AS (
    SELECT period, source_id, min(zone_name) AS zone_name
    FROM sheet_zone_lines SEMI JOIN election_calendar USING (period)
    WHERE kind = 'zone'
    GROUP BY ALL
), drawn AS (
    SELECT DISTINCT period, source_id
    FROM source_zones JOIN election_calendar USING (vintage)
    WHERE source_id IS NOT NULL AND len(geometry) > 0
)
SELECT *, 'not_drawn' AS problem FROM listed ANTI JOIN drawn USING (period, source_id)
UNION ALL
SELECT *, NULL, 'not_in_sheets' FROM drawn ANTI JOIN listed USING (period, source_id)
