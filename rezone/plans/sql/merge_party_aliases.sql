-- uses: counted_votes, audit_alias_rules
SELECT period, source_id, ballot, sequential_party AS party, sum(c.votes)::BIGINT AS votes, count(*)::INT AS spellings,
       valid, round_even(1e4 * sum(c.votes) / nullif(valid, 0), 0) / 100 AS share
FROM counted_votes c JOIN audit_alias_rules USING (party)
GROUP BY period, source_id, ballot, sequential_party, valid
