-- uses: crosswalk_points
SELECT *, population / sum(population) OVER (PARTITION BY vintage, source_id) AS fraction
FROM (SELECT vintage, source_id, target_id, sum(population)::BIGINT AS population FROM crosswalk_points GROUP BY ALL)
