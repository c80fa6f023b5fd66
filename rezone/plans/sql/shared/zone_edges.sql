-- Every edge of both zone tables: from a to b in its own coordinates, and from 1 to 2 in metres.
-- uses: zone_vertices, reproject_boundaries
SELECT layer, feature_id, srid, polygon_no, ring_no, vertex_no,
       own_x AS a_x, own_y AS a_y, lead(own_x) OVER ring AS b_x, lead(own_y) OVER ring AS b_y,
       x AS x1, y AS y1, lead(x) OVER ring AS x2, lead(y) OVER ring AS y2
FROM zone_vertices JOIN reproject_boundaries USING (layer, feature_id, polygon_no, ring_no, vertex_no)
WINDOW ring AS (PARTITION BY layer, feature_id, polygon_no, ring_no ORDER BY vertex_no)
QUALIFY b_x IS NOT NULL
