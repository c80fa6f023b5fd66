-- uses: current_reports, counted_votes
SELECT period, source_id, ballot, r.valid,
       sum(if(party = 'anker', votes, 0))::BIGINT AS anker,
       sum(if(party = 'brise', votes, 0))::BIGINT AS brise,
       sum(if(party = 'eiche', votes, 0))::BIGINT AS eiche,
       sum(if(party = 'funke', votes, 0))::BIGINT AS funke,
       sum(if(party = 'kompass', votes, 0))::BIGINT AS kompass,
       sum(if(party = 'lerche', votes, 0))::BIGINT AS lerche,
       sum(if(party NOT IN ('anker', 'brise', 'eiche', 'funke', 'kompass', 'lerche'), votes, 0))::BIGINT AS other_parties
FROM current_reports r LEFT JOIN counted_votes USING (period, source_id, ballot)
GROUP BY ALL
