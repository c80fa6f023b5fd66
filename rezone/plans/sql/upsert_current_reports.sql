-- uses: current_reports, counted_votes
SELECT period, source_id, ballot, report_id, reported_at, r.eligible, r.voters, r.valid, r.invalid,
       count(party)::INT AS parties, coalesce(sum(votes), 0)::BIGINT AS votes
FROM current_reports r LEFT JOIN counted_votes USING (period, source_id, ballot)
GROUP BY ALL
