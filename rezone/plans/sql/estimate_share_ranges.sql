-- uses: second_ballots, densify_party_votes, prepare_crosswalk
WITH ranges AS (
    SELECT period, target_id, party, count(*) AS counted, min(1e2 * votes / valid) AS min_share,
           max(1e2 * votes / valid) AS max_share,
           first(source_id ORDER BY round(weight, 9) DESC, source_id) AS main_source_id,
           first(weight ORDER BY round(weight, 9) DESC, source_id) AS main_weight
    FROM densify_party_votes JOIN prepare_crosswalk USING (period, source_id)
    WHERE ballot = 'zweitstimmen' AND weight > 0 AND valid > 0
    GROUP BY ALL
)
SELECT period, target_id, party, share, coalesce(counted, 0) AS sources, min_share, max_share, main_source_id, main_weight
FROM second_ballots LEFT JOIN ranges USING (period, target_id, party)
