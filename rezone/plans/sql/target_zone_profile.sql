-- uses: assign_points_to_targets, usable_points, spots_in_metres, polygon_measures
WITH shapes AS (
    SELECT feature_id AS target_id, sum(area) / 1e6 AS area, sum(length) / 1e3 AS length
    FROM polygon_measures
    WHERE layer = 'target'
    GROUP BY ALL
), people AS (
    SELECT target_id, count(*) AS spots, sum(population) AS people,
           sum(population * x) / sum(population) AS centre_x, sum(population * y) / sum(population) AS centre_y
    FROM assign_points_to_targets JOIN usable_points USING (point_id, population) JOIN spots_in_metres USING (lon, lat)
    GROUP BY ALL
)
SELECT target_id, coalesce(area, 0) AS area_km2, coalesce(length, 0) AS perimeter_km, coalesce(spots, 0) AS points,
       coalesce(people, 0)::BIGINT AS population, population / nullif(area, 0) AS density, centre_x, centre_y
FROM target_zones LEFT JOIN shapes USING (target_id) LEFT JOIN people USING (target_id)
