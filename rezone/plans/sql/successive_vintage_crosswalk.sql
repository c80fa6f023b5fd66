-- uses: assign_points_to_sources, usable_points
WITH successors AS (
    SELECT vintage, lead(vintage) OVER (ORDER BY vintage) AS next_vintage FROM (SELECT DISTINCT vintage FROM source_zones)
), moves AS (
    SELECT a.vintage, next_vintage, a.source_id, b.source_id AS next_source_id, sum(population)::BIGINT AS population
    FROM assign_points_to_sources a
    JOIN successors USING (vintage)
    JOIN usable_points USING (point_id)
    JOIN assign_points_to_sources b ON b.point_id = a.point_id AND b.vintage = next_vintage
    GROUP BY ALL
), fractions AS (
    SELECT *, population / sum(population) OVER (PARTITION BY vintage, source_id) AS from_fraction,
           population / sum(population) OVER (PARTITION BY vintage, next_source_id) AS to_fraction
    FROM moves
)
SELECT *, CASE WHEN least(from_fraction, to_fraction) >= 19 / 20 THEN 'same' WHEN from_fraction >= 19 / 20 THEN 'absorbed'
               WHEN to_fraction >= 19 / 20 THEN 'split_off' ELSE 'mixed' END AS relation
FROM fractions
