-- Every zone gets a row for every party first, so that one grouping yields votes, totals and lineage.
-- uses: densify_party_votes, prepare_crosswalk
WITH sums AS (
    SELECT period, target_id, ballot, party, round(sum(weight * votes), 6) AS exact_votes,
           round(sum(weight * coalesce(eligible, 0)), 6) AS exact_eligible,
           round(sum(weight * coalesce(voters, 0)), 6) AS exact_voters,
           round(sum(weight * coalesce(valid, 0)), 6) AS exact_valid,
           round(sum(weight * coalesce(invalid, 0)), 6) AS exact_invalid,
           string_agg(source_id::VARCHAR, ', ' ORDER BY source_id) AS source_ids,
           string_agg(printf('%g', round_even(round(weight * 100, 6), 0) / 100), ', ' ORDER BY source_id) AS weights
    FROM densify_party_votes JOIN prepare_crosswalk USING (period, source_id)
    WHERE weight IS NOT NULL AND period IN (SELECT period FROM election_calendar)
    GROUP BY ALL
)
SELECT period, target_id, zone_name, ballot, party, trunc(exact_votes)::BIGINT AS votes,
       round_even(round(1e4 * exact_votes / nullif(exact_valid, 0), 6), 0) / 100 AS share,
       trunc(exact_eligible)::BIGINT AS eligible, trunc(exact_voters)::BIGINT AS voters,
       trunc(exact_valid)::BIGINT AS valid, trunc(exact_invalid)::BIGINT AS invalid, source_ids, weights
FROM sums LEFT JOIN target_zones USING (target_id)
WHERE exact_votes >= 1
