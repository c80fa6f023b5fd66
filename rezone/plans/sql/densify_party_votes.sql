-- uses: counted_votes
SELECT period, source_id, ballot, party, coalesce(c.votes, 0) AS votes, c.votes IS NULL AS filled,
       r.eligible, r.voters, r.valid, r.invalid
FROM (SELECT DISTINCT period, source_id, ballot, eligible, voters, valid, invalid FROM counted_votes) r
JOIN (SELECT DISTINCT period, party FROM counted_votes) USING (period)
LEFT JOIN counted_votes c USING (period, source_id, ballot, party)
