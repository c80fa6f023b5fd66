-- Each cell takes over the lowest point id of its neighbours until nothing changes.
-- uses: assign_points_to_targets, usable_points, spots_in_metres
WITH RECURSIVE points AS (
    SELECT point_id, population, target_id, floor(x / 100)::BIGINT AS cell_x, floor(y / 100)::BIGINT AS cell_y
    FROM assign_points_to_targets JOIN usable_points USING (point_id, population) JOIN spots_in_metres USING (lon, lat)
), cells AS (
    SELECT cell_x, cell_y, min(point_id) AS cell FROM points GROUP BY ALL HAVING sum(population) >= 10
), touching AS MATERIALIZED (
    SELECT a.cell, b.cell AS neighbour
    FROM (SELECT *, unnest(range(9)) AS side FROM cells) a
    JOIN cells b ON b.cell_x = a.cell_x + side // 3 - 1 AND b.cell_y = a.cell_y + side % 3 - 1
), spread AS (
    SELECT cell, cell AS label, true AS changed FROM cells
    UNION ALL
    SELECT neighbour, min(label), min(label) < min(label) FILTER (cell = neighbour)
    FROM spread JOIN touching USING (cell)
    GROUP BY neighbour
    QUALIFY bool_or(min(label) < min(label) FILTER (cell = neighbour)) OVER ()
)
SELECT settlement_id, count(DISTINCT cell) AS cells, sum(population)::BIGINT AS population, count(DISTINCT target_id) AS targets
FROM points
JOIN cells USING (cell_x, cell_y)
JOIN (SELECT cell, min(label) AS settlement_id FROM spread GROUP BY ALL) USING (cell)
GROUP BY ALL
