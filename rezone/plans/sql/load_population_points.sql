-- uses: spots_in_metres
WITH judged AS (
    SELECT *, CASE
        WHEN lon IS NULL OR lat IS NULL THEN 'no_position'
        WHEN lon NOT BETWEEN -20 AND 40 OR lat NOT BETWEEN 5 AND 80 THEN 'out_of_range'
        WHEN NOT (isfinite(lon) AND isfinite(lat)) THEN 'out_of_range'
        WHEN population IS NULL OR population < 0 THEN 'withheld'
        WHEN population = 0 THEN 'empty'
        ELSE 'usable'
    END AS status
    FROM population_points
)
SELECT point_id, status, if(status = 'usable', s.x, NULL) AS x, if(status = 'usable', s.y, NULL) AS y, population, municipality_id
FROM judged LEFT JOIN spots_in_metres s USING (lon, lat)
