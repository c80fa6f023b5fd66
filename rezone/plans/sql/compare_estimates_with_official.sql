-- uses: second_ballots, harmonize_official_sheets
WITH official AS (
    SELECT * FROM harmonize_official_sheets WHERE ballot = 'zweitstimmen'
    QUALIFY row_number() OVER (PARTITION BY target_id, party ORDER BY votes DESC, share DESC NULLS LAST) = 1
)
SELECT target_id, party,
       CASE WHEN o.votes IS NULL THEN 'estimate_only' WHEN e.votes IS NULL THEN 'official_only' ELSE 'both' END AS presence,
       e.votes AS estimated_votes, o.votes AS official_votes, e.share AS estimated_share, o.share AS official_share,
       round(e.share - o.share, 2) AS share_error
FROM (SELECT * FROM second_ballots WHERE period = 2021) e FULL JOIN official o USING (target_id, party)
