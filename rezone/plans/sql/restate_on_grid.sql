-- uses: assign_points_to_sources, usable_points, spots_in_metres, densify_party_votes
WITH people AS (
    SELECT vintage, source_id, floor(x / 5000)::BIGINT AS cell_x, floor(y / 5000)::BIGINT AS cell_y,
           sum(population) AS population
    FROM assign_points_to_sources JOIN usable_points USING (point_id) JOIN spots_in_metres USING (lon, lat)
    GROUP BY ALL
), portions AS (
    SELECT *, population / sum(population) OVER (PARTITION BY vintage, source_id) AS portion FROM people
), sums AS (
    SELECT period, cell_x, cell_y, party, sum(portion * votes) AS votes, sum(portion * coalesce(valid, 0)) AS valid
    FROM portions JOIN election_calendar USING (vintage) JOIN densify_party_votes USING (period, source_id)
    WHERE ballot = 'zweitstimmen'
    GROUP BY ALL
)
SELECT *, 100 * votes / nullif(valid, 0) AS share FROM sums WHERE votes > 0
