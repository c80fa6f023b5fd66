-- uses: usable_points, contained_points
SELECT point_id, population, target_id, state_code
FROM usable_points
LEFT JOIN (SELECT point_id, min(feature_id) AS target_id FROM contained_points WHERE layer = 'target' GROUP BY ALL) USING (point_id)
LEFT JOIN target_zones USING (target_id)
