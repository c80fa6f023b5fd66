-- uses: second_ballots, target_adjacency
WITH shares AS (
    SELECT * FROM second_ballots SEMI JOIN target_zones USING (target_id) WHERE share IS NOT NULL
), deviations AS (
    SELECT period, party, target_id, coalesce(share, 0) - avg(coalesce(share, 0)) OVER (PARTITION BY period, party) AS deviation
    FROM (SELECT DISTINCT period, target_id FROM shares)
    JOIN (SELECT DISTINCT period, party FROM shares) USING (period)
    LEFT JOIN shares USING (period, target_id, party)
    WHERE party IN ('anker', 'brise', 'eiche', 'funke', 'kompass', 'lerche')
), spread AS (
    SELECT period, party, count(*) AS zones, if(min(deviation) < max(deviation), sum(deviation ^ 2), NULL) AS squares
    FROM deviations
    GROUP BY ALL
), neighbours AS (
    SELECT a.period, a.party, count(*) AS borders, sum(a.deviation * b.deviation) AS products
    FROM target_adjacency JOIN deviations a USING (target_id)
    JOIN deviations b ON b.target_id = neighbour_id AND a.period = b.period AND a.party = b.party
    GROUP BY ALL
)
SELECT period, party, zones, coalesce(borders, 0) AS pairs, zones / borders * products / squares AS morans_i
FROM spread LEFT JOIN neighbours USING (period, party)
