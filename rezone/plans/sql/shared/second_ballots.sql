-- The restated second ballots, with each party's proportion of its zone's restated votes.
-- uses: reallocate_results
SELECT *, votes / sum(votes) OVER (PARTITION BY period, target_id) AS proportion
FROM reallocate_results
WHERE ballot = 'zweitstimmen'
