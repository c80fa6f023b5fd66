-- uses: results_with_official
SELECT period, target_id, ballot, if(period = 2021, 'official', 'estimate') AS origin, count(*) AS party_rows,
       sum(votes)::BIGINT AS votes, max(source_ids) AS source_ids
FROM results_with_official
GROUP BY period, target_id, ballot
