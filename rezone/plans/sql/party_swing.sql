-- uses: second_ballots, predecessors
WITH later AS (
    SELECT period, target_id, party, share FROM second_ballots WHERE share IS NOT NULL
), earlier AS (
    SELECT p.period, target_id, party, share FROM later JOIN predecessors p ON later.period = p.previous_period
)
SELECT period, target_id, party, previous_period, coalesce(a.share, 0) AS share, coalesce(b.share, 0) AS previous_share,
       round(coalesce(a.share, 0) - coalesce(b.share, 0), 2) AS swing
FROM (SELECT * FROM later SEMI JOIN earlier USING (period, target_id)) a
FULL JOIN (SELECT * FROM earlier SEMI JOIN later USING (period, target_id)) b USING (period, target_id, party)
JOIN predecessors USING (period)
