-- uses: second_ballots, predecessors
WITH ranked AS (
    SELECT period, target_id, election_no, party AS winner, share AS winner_share, lead(party) OVER race AS runner_up,
           votes - lead(votes, 1, 0) OVER race AS lead_votes
    FROM second_ballots JOIN predecessors USING (period)
    WINDOW race AS (PARTITION BY period, target_id ORDER BY votes DESC, party)
    QUALIFY row_number() OVER race = 1
), runs AS (
    SELECT *, election_no - row_number() OVER (PARTITION BY target_id, winner ORDER BY period) AS run FROM ranked
)
SELECT r.period, r.target_id, r.winner, r.winner_share, r.runner_up, r.lead_votes, r.winner != earlier.winner AS flipped,
       row_number() OVER (PARTITION BY r.target_id, r.winner, r.run ORDER BY r.period)::INT AS streak
FROM runs r LEFT JOIN ranked earlier ON earlier.target_id = r.target_id AND earlier.election_no = r.election_no - 1
