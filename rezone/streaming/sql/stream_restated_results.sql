-- uses: second_ballots, counted_votes, prepare_crosswalk
WITH reported AS (
    SELECT period, target_id, sum(weight) AS reported_weight
    FROM prepare_crosswalk SEMI JOIN (SELECT * FROM counted_votes WHERE ballot = 'zweitstimmen') USING (period, source_id)
    GROUP BY ALL
)
SELECT period, target_id, party, votes, valid, share, reported_weight
FROM second_ballots JOIN reported USING (period, target_id)
