-- uses: second_ballots, counted_votes
WITH RECURSIVE parties AS (
    SELECT * FROM (SELECT period, party, sum(votes) AS restated FROM second_ballots GROUP BY ALL)
    JOIN (SELECT period, party, sum(votes) AS counted FROM counted_votes WHERE ballot = 'zweitstimmen' GROUP BY ALL)
    USING (period, party)
), goals AS (
    SELECT period, party, counted / sum(counted) OVER election * sum(restated) OVER election AS party_goal
    FROM parties
    WINDOW election AS (PARTITION BY period)
), raked AS (
    SELECT period, target_id, party, votes, party_goal, votes::DOUBLE AS raked_votes, 0 AS step
    FROM second_ballots JOIN goals USING (period, party)
    UNION ALL
    SELECT period, target_id, party, votes, party_goal, raked_votes * if(
        step % 2 = 0,
        party_goal / sum(raked_votes) OVER (PARTITION BY period, party),
        sum(votes) OVER (PARTITION BY period, target_id) / sum(raked_votes) OVER (PARTITION BY period, target_id)
    ), step + 1
    FROM raked
    WHERE step < 40
)
SELECT period, target_id, party, votes, raked_votes FROM raked WHERE step = 40
