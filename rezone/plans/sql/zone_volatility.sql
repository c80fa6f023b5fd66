-- uses: second_ballots, predecessors
WITH earlier AS (
    SELECT p.period, target_id, party, proportion FROM second_ballots s JOIN predecessors p ON s.period = p.previous_period
)
SELECT period, target_id, count(a.proportion) AS parties, 1 / sum(a.proportion ^ 2) AS effective_parties,
       if(count(b.proportion) > 0, 50 * sum(abs(coalesce(a.proportion, 0) - coalesce(b.proportion, 0))), NULL) AS volatility
FROM second_ballots a FULL JOIN earlier b USING (period, target_id, party)
GROUP BY period, target_id
HAVING count(a.proportion) > 0
