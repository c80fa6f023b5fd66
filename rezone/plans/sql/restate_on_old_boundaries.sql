-- uses: counted_votes, overlap_pairs
WITH forth AS (
    SELECT *, fraction / sum(fraction) OVER (PARTITION BY vintage, source_id) AS weight FROM overlap_pairs WHERE fraction > 0
), back AS (
    SELECT target_id, source_id AS base_source_id, fraction / sum(fraction) OVER (PARTITION BY target_id) AS weight
    FROM overlap_pairs
    WHERE fraction > 0 AND vintage = (SELECT min(vintage) FROM election_calendar)
), moved AS (
    SELECT period, base_source_id, party, sum(votes * forth.weight * back.weight) AS votes
    FROM counted_votes JOIN election_calendar USING (period) JOIN forth USING (vintage, source_id) JOIN back USING (target_id)
    WHERE ballot = 'zweitstimmen'
    GROUP BY ALL
)
SELECT *, 100 * votes / sum(votes) OVER (PARTITION BY period, base_source_id) AS share FROM moved
