-- uses: harmonize_result_sheets, merge_party_aliases
SELECT period, source_id, ballot, coalesce(sum(s.votes), 0)::BIGINT AS sheet_votes,
       coalesce(sum(r.votes), 0)::BIGINT AS report_votes,
       count(*) FILTER (s.votes IS DISTINCT FROM r.votes) AS differing_parties,
       sum(abs(coalesce(s.votes, 0) - coalesce(r.votes, 0)))::BIGINT AS differing_votes
FROM harmonize_result_sheets s FULL JOIN merge_party_aliases r USING (period, source_id, ballot, party)
GROUP BY ALL
