WITH reports AS (
    SELECT DISTINCT report_id, period, source_id, reported_at, (epoch_us(received_at) - epoch_us(reported_at)) / 1e6 AS delay
    FROM zone_reports
)
SELECT period, date_trunc('hour', reported_at) AS hour_start, count(*) AS reports, count(DISTINCT source_id) AS zones,
       count(*) FILTER (delay > 3600) AS late_reports, floor(max(delay))::BIGINT AS max_delay_seconds
FROM reports
GROUP BY ALL
