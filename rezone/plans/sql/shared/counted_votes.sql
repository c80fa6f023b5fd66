-- The positive votes per named party of each current report, with the report's totals.
-- uses: current_reports
SELECT period, source_id, ballot, eligible, voters, valid, invalid, entry.party AS party,
       sum(entry.votes)::BIGINT AS votes
FROM (SELECT *, unnest(party_votes) AS entry FROM current_reports)
WHERE entry.party IS NOT NULL AND entry.votes > 0
GROUP BY ALL
