-- uses: redrawn_features
WITH polygons AS (
    SELECT file_id, feature_no, generate_subscripts(geometry, 1)::INT AS polygon_no, unnest(geometry) AS rings
    FROM redrawn_features
    WHERE status = 'ok'
), rings AS (
    SELECT * EXCLUDE (rings), generate_subscripts(rings, 1)::INT AS ring_no, unnest(rings) AS ring FROM polygons
), edges AS (
    SELECT * EXCLUDE (p, q), p[1] AS x1, p[2] AS y1, q[1] AS x2, q[2] AS y2
    FROM (SELECT * EXCLUDE (ring), unnest(range(1, len(ring))) AS edge_no, unnest(ring[:-2]) AS p, unnest(ring[2:]) AS q FROM rings)
)
SELECT file_id, feature_no, polygon_no, ring_no, count(*) AS crossings, min(a.edge_no)::INT AS first_edge
FROM edges a JOIN edges b USING (file_id, feature_no, polygon_no, ring_no)
WHERE a.edge_no < b.edge_no
  AND sign((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
    * sign((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) < 0
  AND sign((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
    * sign((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) < 0
GROUP BY ALL
