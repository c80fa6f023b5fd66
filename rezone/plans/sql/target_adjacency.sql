-- uses: zone_edges
WITH edges AS (
    SELECT DISTINCT target_id, state_code, least([a_x, a_y], [b_x, b_y]) AS one_end,
           greatest([a_x, a_y], [b_x, b_y]) AS other_end, sqrt((x2 - x1) ^ 2 + (y2 - y1) ^ 2) AS length
    FROM zone_edges JOIN target_zones ON layer = 'target' AND feature_id = target_id
    WHERE a_x != b_x OR a_y != b_y
)
SELECT a.target_id, b.target_id AS neighbour_id, count(*) AS edges, sum(a.length) AS border_length,
       a.state_code != b.state_code AS state_border
FROM edges a JOIN edges b USING (one_end, other_end)
WHERE a.target_id < b.target_id
GROUP BY ALL
