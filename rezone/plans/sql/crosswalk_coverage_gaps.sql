-- uses: counted_votes, prepare_crosswalk
WITH counted AS (
    SELECT period, source_id, sum(votes)::DOUBLE AS votes
    FROM counted_votes SEMI JOIN election_calendar USING (period)
    WHERE ballot = 'zweitstimmen'
    GROUP BY ALL
), weights AS (
    SELECT * FROM prepare_crosswalk SEMI JOIN election_calendar USING (period) WHERE weight > 0
), uncounted AS (
    SELECT * FROM weights ANTI JOIN counted USING (period, source_id)
), covered AS (
    SELECT period, target_id
    FROM target_zones JOIN election_calendar
    ON period >= CASE WHEN regexp_full_match(state_code, '0[1-9]') THEN 0 WHEN state_code = '10' THEN 1957 ELSE 1990 END
)
SELECT period, 'source_without_weight' AS problem, source_id AS zone_id, votes AS amount
FROM counted ANTI JOIN weights USING (period, source_id)
UNION ALL
SELECT period, 'source_without_count', source_id, sum(weight) FROM uncounted GROUP BY period, source_id
UNION ALL
SELECT period, 'target_incomplete', target_id, sum(weight) FROM uncounted GROUP BY period, target_id
UNION ALL
SELECT DISTINCT period, 'target_unknown', target_id, NULL FROM weights ANTI JOIN target_zones USING (target_id)
UNION ALL
SELECT period, 'target_without_weight', target_id, NULL FROM covered ANTI JOIN weights USING (period, target_id)
