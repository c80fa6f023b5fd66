SELECT period, source_id, coalesce(c.vintage, period) AS vintage,
       (SELECT max(z.vintage) FROM source_zones z WHERE z.vintage <= r.period) AS asof_vintage,
       (SELECT count(*) FROM source_zones z
        WHERE z.source_id = r.source_id AND z.vintage = coalesce(c.vintage, r.period) AND len(geometry) > 0) AS features
FROM (SELECT DISTINCT period, source_id FROM zone_reports) r LEFT JOIN election_calendar c USING (period)
