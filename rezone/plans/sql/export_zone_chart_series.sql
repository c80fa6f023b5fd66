-- uses: results_with_official
WITH points AS (
    SELECT target_id, party, period, max(share) AS share
    FROM results_with_official
    WHERE ballot = 'zweitstimmen' AND share IS NOT NULL AND party IN ('anker', 'brise', 'eiche', 'funke', 'kompass', 'lerche')
    GROUP BY ALL
)
SELECT target_id, party, zone_name, list(period ORDER BY period) AS periods, list(share ORDER BY period) AS shares,
       first(period ORDER BY share DESC, period) AS peak_period
FROM points LEFT JOIN target_zones USING (target_id)
GROUP BY ALL
