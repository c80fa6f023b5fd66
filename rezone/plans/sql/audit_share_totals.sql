-- uses: reallocate_results
SELECT period, target_id, ballot, zone_name, count(*) AS parties, sum(share::DECIMAL(30, 2))::DOUBLE AS share_sum
FROM reallocate_results
GROUP BY ALL
HAVING sum(share::DECIMAL(30, 2)) > 100.1
