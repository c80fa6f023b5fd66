-- uses: current_reports, counted_votes
SELECT period, ballot, party, label, votes, zones, 1e2 * votes / nullif(valid, 0) AS share
FROM (SELECT period, ballot, party, sum(votes)::BIGINT AS votes, count(*) AS zones FROM counted_votes GROUP BY ALL)
JOIN (SELECT period, ballot, sum(valid) AS valid FROM current_reports GROUP BY ALL) USING (period, ballot)
LEFT JOIN (SELECT party, min(label) AS label FROM party_glossary GROUP BY ALL) USING (party)
