-- uses: contained_points, usable_points, assign_points_to_sources
WITH unnumbered AS (
    SELECT feature_id, vintage FROM source_zones WHERE source_id IS NULL
), residents AS (
    SELECT *, sum(population) OVER (PARTITION BY feature_id) AS total
    FROM (
        SELECT point_id, vintage, population, min(feature_id) AS feature_id
        FROM contained_points JOIN unnumbered USING (feature_id) JOIN usable_points USING (point_id)
        WHERE layer = 'source'
        GROUP BY ALL)
), elsewhere AS (
    SELECT feature_id, r.vintage, source_id, a.vintage AS seen_in, sum(population) / any_value(total) AS agreement
    FROM residents r JOIN assign_points_to_sources a USING (point_id)
    GROUP BY ALL
), nearest AS (
    SELECT * FROM elsewhere ANTI JOIN (FROM source_zones WHERE len(geometry) > 0) USING (vintage, source_id)
    WHERE agreement > 0.5
    QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY abs(seen_in - vintage), seen_in) = 1
)
SELECT * FROM unnumbered LEFT JOIN nearest USING (feature_id, vintage)
