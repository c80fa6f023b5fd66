-- uses: overlap_pairs
WITH weights AS (
    SELECT *, fraction / nullif(sum(fraction) OVER (PARTITION BY vintage, target_id), 0) AS weight FROM overlap_pairs
), per_period AS (
    SELECT coalesce(period, vintage) AS period, source_id, target_id, weight
    FROM weights LEFT JOIN election_calendar c USING (vintage)
    WHERE c.period IS NOT NULL OR vintage NOT IN (SELECT period FROM election_calendar)
)
SELECT per_period.*
FROM per_period LEFT JOIN target_zones USING (target_id)
WHERE period >= CASE WHEN regexp_full_match(state_code, '0[1-9]') THEN 0 WHEN state_code = '10' THEN 1957 ELSE 1990 END
