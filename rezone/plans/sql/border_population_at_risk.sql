-- uses: contained_points, usable_points, spots_in_metres, zone_edges
WITH feet AS (
    SELECT *, least(greatest(((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / nullif((x2 - x1) ^ 2 + (y2 - y1) ^ 2, 0), 0), 1) AS along
    FROM contained_points
    JOIN (SELECT feature_id, vintage, source_id FROM source_zones WHERE vintage < 1990) USING (feature_id)
    JOIN usable_points USING (point_id)
    JOIN spots_in_metres USING (lon, lat)
    JOIN zone_edges USING (layer, feature_id)
    WHERE layer = 'source'
), distances AS (
    SELECT feature_id, vintage, source_id, point_id, population AS people,
           min(sqrt((x - x1 - along * (x2 - x1)) ^ 2 + (y - y1 - along * (y2 - y1)) ^ 2)) AS distance
    FROM feet
    GROUP BY ALL
)
SELECT feature_id, vintage, source_id, sum(people)::BIGINT AS population,
       sum(if(distance <= 300, people, 0))::BIGINT AS within_300, sum(if(distance <= 1000, people, 0))::BIGINT AS within_1000
FROM distances
GROUP BY ALL
