-- uses: second_ballots
WITH placed AS (
    SELECT period, target_id, party, votes, valid, unnest(['all', coalesce(state_code, 'unknown')]) AS area
    FROM second_ballots LEFT JOIN target_zones USING (target_id)
), areas AS (
    SELECT period, area, sum(valid)::BIGINT AS valid
    FROM (SELECT DISTINCT period, area, target_id, valid FROM placed)
    GROUP BY ALL
)
SELECT *, 1e2 * votes / nullif(valid, 0) AS share
FROM (SELECT period, area, party, sum(votes)::BIGINT AS votes, count(*) AS targets FROM placed GROUP BY ALL)
JOIN areas USING (period, area)
