-- uses: assign_points_to_targets, assign_points_to_sources
SELECT vintage, target_id, sum(p.population)::BIGINT AS population,
       sum(if(candidates IS NULL, p.population, 0))::BIGINT AS gap_population,
       sum(if(candidates > 1, p.population, 0))::BIGINT AS overlap_population
FROM (SELECT *, unnest((SELECT list(DISTINCT vintage) FROM source_zones)) AS vintage FROM assign_points_to_targets) p
LEFT JOIN assign_points_to_sources USING (point_id, vintage)
WHERE target_id IS NOT NULL
GROUP BY ALL
