-- uses: counted_votes, reallocate_results
WITH parties AS (
    SELECT period, ballot, party, source_votes, coalesce(restated, 0) AS restated_votes
    FROM (SELECT period, ballot, party, sum(votes)::BIGINT AS source_votes FROM counted_votes GROUP BY ALL)
    LEFT JOIN (SELECT period, ballot, party, sum(votes)::BIGINT AS restated FROM reallocate_results GROUP BY ALL)
    USING (period, ballot, party)
    WHERE period IN (SELECT period FROM election_calendar)
)
SELECT *, restated_votes / source_votes AS ratio, 1e2 * source_votes / sum(source_votes) OVER election AS source_share,
       1e2 * restated_votes / nullif(sum(restated_votes) OVER election, 0) AS restated_share
FROM parties
WINDOW election AS (PARTITION BY period, ballot)
