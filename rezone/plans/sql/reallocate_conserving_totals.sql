-- uses: counted_votes, overlap_pairs
WITH weights AS (
    SELECT *, fraction / sum(fraction) OVER (PARTITION BY vintage, source_id) AS weight FROM overlap_pairs WHERE fraction > 0
), parts AS (
    SELECT * FROM counted_votes JOIN election_calendar USING (period) JOIN weights USING (vintage, source_id)
), totals AS (
    SELECT period, target_id, ballot, sum(weight * coalesce(valid, 0)) AS valid
    FROM (SELECT DISTINCT * EXCLUDE (party, votes) FROM parts)
    GROUP BY ALL
)
SELECT *, 100 * votes / nullif(valid, 0) AS share
FROM (SELECT period, target_id, ballot, party, sum(weight * votes) AS votes FROM parts GROUP BY ALL)
JOIN totals USING (period, target_id, ballot)
