WITH touched AS (
    SELECT period, target_id, count(DISTINCT source_id) FILTER (fraction > 0) AS sources, round(sum(fraction), 6) AS raw_total
    FROM zone_overlaps JOIN election_calendar USING (vintage)
    GROUP BY ALL
)
SELECT period, target_id, state_code, sources, raw_total, 1 / raw_total AS amplification,
       period >= CASE WHEN regexp_full_match(state_code, '0[1-9]') THEN 0 WHEN state_code = '10' THEN 1957 ELSE 1990 END AS covered
FROM touched LEFT JOIN target_zones USING (target_id)
WHERE raw_total > 0 AND raw_total < 0.25
