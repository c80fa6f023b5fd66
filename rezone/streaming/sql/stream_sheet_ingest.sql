-- uses: harmonize_result_sheets
SELECT period, ballot, party, sum(votes)::BIGINT AS votes, count(DISTINCT source_id) AS zones
FROM harmonize_result_sheets
GROUP BY ALL
