-- uses: current_reports
WITH entries AS (
    SELECT report_id, unnest(party_votes) AS entry FROM current_reports
), parties AS (
    SELECT report_id, entry.party AS party, count(*) AS listed,
           count(*) FILTER (entry.party IS NULL OR entry.votes IS NULL OR entry.votes < 0) AS bad,
           sum(entry.votes) FILTER (entry.party IS NOT NULL AND entry.votes > 0) AS votes
    FROM entries
    GROUP BY ALL
), lists AS (
    SELECT report_id, sum(votes) AS votes, sum(bad) AS bad, count(party) FILTER (listed > 1) AS repeated
    FROM parties
    GROUP BY ALL
), amounts AS (
    SELECT report_id, period, source_id, ballot,
           unnest(['missing_total', 'voters_exceed_eligible', 'ballots_mismatch', 'votes_mismatch', 'bad_entry',
                   'repeated_party']) AS rule,
           unnest([4 - list_count([eligible, voters, valid, invalid]), if(voters > eligible, voters - eligible, 0),
                   valid + invalid - voters, coalesce(votes, 0) - valid, bad, repeated])::BIGINT AS amount
    FROM current_reports LEFT JOIN lists USING (report_id)
)
SELECT report_id, rule, period, source_id, ballot, amount FROM amounts WHERE amount != 0
