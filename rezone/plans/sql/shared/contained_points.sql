-- Every feature with each usable point that lies in one of its outer rings and in none of that ring's holes.
-- uses: usable_points, spots_in_metres, zone_edges
WITH probes AS (
    SELECT point_id, 4326 AS system, lon AS x, lat AS y FROM usable_points
    UNION ALL
    SELECT point_id, 25832, x, y FROM usable_points JOIN spots_in_metres USING (lon, lat)
), boxes AS (
    SELECT layer, feature_id, polygon_no, srid, min(a_x) AS west, max(a_x) AS east, min(a_y) AS south, max(a_y) AS north
    FROM zone_edges
    GROUP BY ALL
), nearby AS MATERIALIZED (
    SELECT * FROM probes JOIN boxes ON x BETWEEN west AND east AND y BETWEEN south AND north
), upward AS (
    SELECT layer, feature_id, polygon_no, ring_no, least(a_y, b_y) AS low_y, greatest(a_y, b_y) AS high_y,
           if(a_y < b_y, a_x, b_x) AS low_x, if(a_y < b_y, b_x, a_x) AS high_x
    FROM zone_edges
    WHERE a_y != b_y
), in_rings AS (
    SELECT layer, feature_id, polygon_no, ring_no, point_id
    FROM nearby JOIN upward USING (layer, feature_id, polygon_no)
    WHERE system = srid AND y >= low_y AND y < high_y AND x < low_x + (y - low_y) * (high_x - low_x) / (high_y - low_y)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT DISTINCT layer, feature_id, point_id
FROM in_rings
GROUP BY layer, feature_id, polygon_no, point_id
HAVING max(ring_no) = 1
