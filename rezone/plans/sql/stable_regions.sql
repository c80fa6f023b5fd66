-- uses: overlap_pairs
WITH RECURSIVE links AS (
    SELECT * FROM overlap_pairs WHERE round(fraction, 6) >= 0.1
), steps AS (
    SELECT DISTINCT vintage, a.target_id, b.target_id AS next_id FROM links a JOIN links b USING (vintage, source_id)
), reached AS (
    SELECT vintage, target_id, target_id AS start_id FROM overlap_pairs
    UNION
    SELECT vintage, next_id, start_id FROM reached JOIN steps USING (vintage, target_id) WHERE start_id < next_id
), targets AS (
    SELECT vintage, target_id, min(start_id) AS region_id FROM reached GROUP BY ALL
), zones AS (
    SELECT vintage, 'target' AS side, target_id AS zone_id, region_id FROM targets
    UNION ALL
    SELECT vintage, 'source', source_id, min(region_id) FILTER (round(fraction, 6) >= 0.1)
    FROM overlap_pairs JOIN targets USING (vintage, target_id)
    GROUP BY vintage, source_id
)
SELECT *, count(*) FILTER (side = 'source') OVER whole AS sources, count(*) FILTER (side = 'target') OVER whole AS targets
FROM zones
WINDOW whole AS (PARTITION BY vintage, region_id, if(region_id IS NULL, zone_id, NULL))
