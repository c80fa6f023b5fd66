-- uses: assign_points_to_targets, usable_points, spots_in_metres, zone_edges
WITH strays AS (
    SELECT point_id, population, x, y
    FROM assign_points_to_targets JOIN usable_points USING (point_id, population) JOIN spots_in_metres USING (lon, lat)
    WHERE target_id IS NULL
), feet AS (
    SELECT *, least(greatest(((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / nullif((x2 - x1) ^ 2 + (y2 - y1) ^ 2, 0), 0), 1) AS along
    FROM strays JOIN zone_edges
    ON x BETWEEN least(x1, x2) - 1001 AND greatest(x1, x2) + 1001 AND y BETWEEN least(y1, y2) - 1001 AND greatest(y1, y2) + 1001
    WHERE layer = 'target'
), tied AS (
    SELECT point_id, feature_id, sqrt((x - x1 - along * (x2 - x1)) ^ 2 + (y - y1 - along * (y2 - y1)) ^ 2) AS gap
    FROM feet
    QUALIFY gap <= min(gap) OVER (PARTITION BY point_id) + 0.001
), nearest AS (
    SELECT point_id, min(feature_id) AS target_id, min(gap) AS distance FROM tied GROUP BY ALL HAVING min(gap) <= 1000
)
SELECT point_id, population, target_id, distance FROM strays LEFT JOIN nearest USING (point_id)
