-- uses: counted_votes
WITH zones AS (
    SELECT period, source_id, max(valid) FILTER (ballot = 'erststimmen') AS first_valid,
           max(valid) FILTER (ballot = 'zweitstimmen') AS second_valid, max(votes) FILTER (ballot = 'erststimmen') AS best
    FROM counted_votes
    GROUP BY ALL
), parties AS (
    SELECT period, source_id, party, sum(if(ballot = 'erststimmen', votes, 0))::BIGINT AS first_votes,
           sum(if(ballot = 'zweitstimmen', votes, 0))::BIGINT AS second_votes
    FROM counted_votes
    WHERE ballot IN ('erststimmen', 'zweitstimmen')
    GROUP BY ALL
)
SELECT parties.*, 1e2 * first_votes / first_valid - 1e2 * second_votes / second_valid AS gap, first_votes = best AS won_zone
FROM parties JOIN zones USING (period, source_id)
WHERE first_valid > 0 AND second_valid > 0
