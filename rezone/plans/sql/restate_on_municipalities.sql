-- uses: counted_votes, assign_points_to_sources, usable_points
WITH portions AS (
    SELECT vintage, source_id, municipality_id,
           sum(population) / sum(sum(population)) OVER (PARTITION BY vintage, source_id) AS portion
    FROM assign_points_to_sources JOIN usable_points USING (point_id)
    GROUP BY vintage, source_id, municipality_id
), parts AS (
    SELECT * FROM counted_votes JOIN election_calendar USING (period) JOIN portions USING (vintage, source_id)
    WHERE ballot = 'zweitstimmen' AND municipality_id IS NOT NULL
), totals AS (
    SELECT period, municipality_id, sum(portion * coalesce(valid, 0)) AS valid
    FROM (SELECT DISTINCT * EXCLUDE (party, votes) FROM parts)
    GROUP BY ALL
)
SELECT *, 100 * votes / nullif(valid, 0) AS share
FROM (SELECT period, municipality_id, party, sum(portion * votes) AS votes FROM parts GROUP BY ALL)
JOIN totals USING (period, municipality_id)
