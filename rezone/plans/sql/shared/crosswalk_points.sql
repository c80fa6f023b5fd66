-- Every usable point with its old and its current zone, per vintage in which it has both.
-- uses: assign_points_to_sources, contained_points, usable_points
SELECT vintage, source_id, point_id, population, adult_citizens, min(target_id) AS target_id
FROM assign_points_to_sources
JOIN usable_points USING (point_id)
JOIN contained_points USING (point_id)
JOIN target_zones ON layer = 'target' AND feature_id = target_id
WHERE vintage >= 1990 OR regexp_full_match(state_code, '0[1-9]|10')
GROUP BY ALL
