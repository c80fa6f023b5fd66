-- The report that counts for each period, zone and ballot.
SELECT *
FROM zone_reports
QUALIFY row_number() OVER (PARTITION BY period, source_id, ballot ORDER BY reported_at DESC, report_id DESC) = 1
