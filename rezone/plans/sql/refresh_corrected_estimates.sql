-- uses: reallocate_results, prepare_crosswalk
WITH early AS (
    SELECT * FROM zone_reports WHERE epoch_us(received_at) < epoch_us(TIMESTAMP '2025-02-10 00:00:00')
    QUALIFY row_number() OVER (PARTITION BY period, source_id, ballot ORDER BY reported_at DESC, report_id DESC) = 1
), parts AS (
    SELECT period, source_id, target_id, ballot, weight, valid, entry.party AS party, entry.votes AS votes
    FROM (SELECT *, unnest(party_votes) AS entry FROM early)
    JOIN election_calendar USING (period)
    JOIN prepare_crosswalk USING (period, source_id)
    WHERE entry.party IS NOT NULL AND entry.votes > 0 AND weight IS NOT NULL
), totals AS (
    SELECT period, target_id, ballot, round(sum(weight * coalesce(valid, 0)), 6) AS exact_valid
    FROM (SELECT DISTINCT * EXCLUDE (party, votes) FROM parts)
    GROUP BY ALL
), earlier AS (
    SELECT period, target_id, ballot, party, trunc(exact_votes)::BIGINT AS old_votes,
           round_even(round(1e4 * exact_votes / nullif(exact_valid, 0), 6), 0) / 100 AS old_share
    FROM (SELECT period, target_id, ballot, party, round(sum(weight * votes), 6) AS exact_votes FROM parts GROUP BY ALL)
    JOIN totals USING (period, target_id, ballot)
    WHERE exact_votes >= 1
)
SELECT period, target_id, ballot, party,
       CASE WHEN old_votes IS NULL THEN 'insert' WHEN votes IS NULL THEN 'delete' ELSE 'update' END AS change,
       old_votes, votes AS new_votes, old_share, share AS new_share
FROM earlier FULL JOIN reallocate_results USING (period, target_id, ballot, party)
WHERE old_votes IS DISTINCT FROM votes OR old_share IS DISTINCT FROM share
