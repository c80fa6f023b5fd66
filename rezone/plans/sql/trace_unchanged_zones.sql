-- uses: successive_vintage_crosswalk
WITH RECURSIVE forerunners AS (
    SELECT s.next_vintage AS vintage, s.next_source_id AS source_id, s.vintage AS earlier, s.source_id AS earlier_id
    FROM successive_vintage_crosswalk s
    WHERE relation = 'same'
    UNION ALL
    SELECT f.vintage, f.source_id, s.vintage, s.source_id
    FROM forerunners f JOIN successive_vintage_crosswalk s ON s.next_vintage = earlier AND s.next_source_id = earlier_id
    WHERE relation = 'same'
)
SELECT vintage, source_id, min(earlier) AS first_vintage, arg_min(earlier_id, earlier) AS first_source_id
FROM forerunners
GROUP BY ALL
