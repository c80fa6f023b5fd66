-- uses: counted_votes, prepare_crosswalk
WITH brought AS (
    SELECT period, target_id, ballot, source_id, weight, sum(weight * votes) AS votes
    FROM counted_votes JOIN prepare_crosswalk USING (period, source_id)
    WHERE weight IS NOT NULL AND period IN (SELECT period FROM election_calendar)
    GROUP BY ALL
)
SELECT *, votes / nullif(sum(votes) OVER (PARTITION BY period, target_id, ballot), 0) AS vote_fraction
FROM brought
