-- uses: overlap_pairs, build_crosswalks
WITH given AS (
    SELECT *, fraction / sum(fraction) OVER (PARTITION BY vintage, target_id) AS weight FROM overlap_pairs WHERE fraction > 0
), overlaid AS (
    SELECT *, fraction / sum(fraction) OVER (PARTITION BY vintage, target_id) AS weight FROM build_crosswalks
)
SELECT vintage, target_id, count(a.weight) AS given_sources, count(b.weight) AS overlaid_sources,
       if(given_sources > 0 AND overlaid_sources > 0,
          1 - sum(least(coalesce(a.weight, 0), coalesce(b.weight, 0))), NULL) AS moved_weight
FROM given a FULL JOIN overlaid b USING (vintage, source_id, target_id)
GROUP BY vintage, target_id
