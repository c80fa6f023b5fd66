-- The inhabited census points with a plausible position. Parquet statistics hide NaN from a range test.
SELECT *
FROM population_points
WHERE lon BETWEEN -20 AND 40 AND lat BETWEEN 5 AND 80 AND isfinite(lon) AND isfinite(lat) AND population > 0
