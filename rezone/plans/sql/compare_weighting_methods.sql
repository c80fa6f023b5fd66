-- uses: overlap_pairs, electorate_weighted_crosswalk, harmonize_result_sheets, harmonize_official_sheets
WITH fractions AS (
    SELECT 'given' AS method, vintage, source_id, target_id, fraction FROM overlap_pairs
    UNION ALL SELECT 'population', vintage, source_id, target_id, fraction FROM electorate_weighted_crosswalk
    UNION ALL SELECT 'electorate', vintage, source_id, target_id, electorate_fraction FROM electorate_weighted_crosswalk
), weights AS (
    SELECT *, fraction / nullif(sum(fraction) OVER (PARTITION BY method, target_id), 0) AS weight
    FROM fractions
    WHERE vintage = coalesce((SELECT min(vintage) FROM election_calendar WHERE period = 2021), 2021)
), facts AS (
    SELECT * FROM harmonize_result_sheets WHERE period = 2021 AND ballot = 'zweitstimmen'
), votes AS (
    SELECT method, target_id, party, sum(weight * votes) AS votes FROM facts JOIN weights USING (source_id) GROUP BY ALL
), totals AS (
    SELECT method, target_id, sum(weight * valid) AS valid
    FROM (SELECT DISTINCT source_id, valid FROM facts) JOIN weights USING (source_id)
    GROUP BY ALL
), official AS (
    SELECT target_id, party, share FROM harmonize_official_sheets WHERE ballot = 'zweitstimmen'
    QUALIFY row_number() OVER (PARTITION BY target_id, party ORDER BY votes DESC, share DESC NULLS LAST) = 1
), errors AS (
    SELECT method, party, 100 * votes / nullif(valid, 0) - share AS points
    FROM votes JOIN totals USING (method, target_id) JOIN official USING (target_id, party)
)
SELECT method, party, count(*) AS zones, avg(points) AS mean_error, avg(abs(points)) AS mean_absolute_error,
       max(abs(points)) AS max_absolute_error
FROM errors
WHERE points IS NOT NULL
GROUP BY ALL
