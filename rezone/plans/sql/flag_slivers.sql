-- uses: polygon_measures
SELECT feature_id, polygon_no, vintage, source_id, area, len(geometry) = 1 AS only_polygon
FROM polygon_measures JOIN source_zones USING (feature_id)
WHERE layer = 'source' AND area < 10000
