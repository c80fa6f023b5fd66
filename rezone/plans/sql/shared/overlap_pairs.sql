-- The raw overlaps with their pieces added up.
SELECT vintage, source_id, target_id, sum(fraction) AS fraction
FROM zone_overlaps
GROUP BY ALL
