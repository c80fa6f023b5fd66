-- Area and border length of every polygon, in metres.
-- uses: zone_edges
WITH rings AS (
    SELECT layer, feature_id, polygon_no, ring_no, abs(sum((x1 - x2) * ((y1 - south) + (y2 - south)))) / 2 AS area,
           sum(sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2)) AS length
    FROM (SELECT *, min(y1) OVER (PARTITION BY layer, feature_id, polygon_no, ring_no) AS south FROM zone_edges)
    GROUP BY ALL
)
SELECT layer, feature_id, polygon_no, sum(if(ring_no = 1, area, -area)) AS area, sum(length) AS length
FROM rings
GROUP BY ALL
