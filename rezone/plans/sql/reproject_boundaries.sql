-- uses: zone_vertices, spots_in_metres
SELECT layer, feature_id, polygon_no, ring_no, vertex_no, if(srid = 4326, s.x, own_x) AS x, if(srid = 4326, s.y, own_y) AS y
FROM zone_vertices LEFT JOIN spots_in_metres s ON lon = own_x AND lat = own_y
