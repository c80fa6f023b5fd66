-- uses: second_ballots
WITH zones AS (
    SELECT DISTINCT period, target_id, eligible, voters, 1e2 * voters / nullif(eligible, 0) AS turnout,
           1e2 * invalid / nullif(voters, 0) AS invalid_rate
    FROM second_ballots
)
SELECT *, 1e2 * sum(voters) OVER election / nullif(sum(eligible) OVER election, 0) AS overall_turnout,
       if(turnout IS NULL, NULL, rank() OVER (PARTITION BY period ORDER BY turnout DESC NULLS LAST)) AS turnout_rank
FROM zones
WINDOW election AS (PARTITION BY period)
