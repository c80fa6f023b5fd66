-- uses: overlap_pairs, counted_votes
WITH weights AS (
    SELECT *, fraction / sum(fraction) OVER (PARTITION BY period, source_id) AS there,
           fraction / sum(fraction) OVER (PARTITION BY period, target_id) AS back
    FROM overlap_pairs JOIN election_calendar USING (vintage)
    WHERE fraction > 0
), counted AS (
    SELECT *, votes / sum(votes) OVER (PARTITION BY period, source_id) AS part
    FROM counted_votes
    WHERE ballot = 'zweitstimmen'
), returned AS (
    SELECT period, b.source_id, party, sum(votes * a.there * b.back) AS amount,
           amount / sum(amount) OVER (PARTITION BY period, b.source_id) AS part
    FROM counted JOIN weights a USING (period, source_id) JOIN weights b USING (period, target_id)
    GROUP BY period, b.source_id, party
)
SELECT period, source_id, sum(votes)::BIGINT AS votes,
       100 - 100 * sum(least(coalesce(c.part, 0), coalesce(r.part, 0))) AS error
FROM counted c FULL JOIN returned r USING (period, source_id, party)
GROUP BY period, source_id
HAVING count(c.part) > 0 AND count(r.part) > 0
