-- uses: contained_points
SELECT point_id, vintage, min(z.source_id) AS source_id, count(DISTINCT z.source_id)::INT AS candidates
FROM contained_points JOIN source_zones z USING (feature_id)
WHERE layer = 'source' AND z.source_id IS NOT NULL
GROUP BY ALL
