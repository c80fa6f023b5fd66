-- uses: second_ballots
SELECT period, party, row_number() OVER (PARTITION BY period, party ORDER BY share DESC, votes DESC, target_id)::INT AS place,
       target_id, zone_name, votes, share
FROM second_ballots
WHERE share IS NOT NULL
QUALIFY place <= 10
