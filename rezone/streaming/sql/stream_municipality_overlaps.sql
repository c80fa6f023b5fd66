-- uses: assign_points_to_targets, usable_points
WITH pairs AS (
    SELECT target_id, municipality_id, count(*) AS points, sum(population)::BIGINT AS population
    FROM assign_points_to_targets JOIN usable_points USING (point_id, population)
    WHERE target_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, population / sum(population) OVER (PARTITION BY target_id) AS target_fraction FROM pairs
