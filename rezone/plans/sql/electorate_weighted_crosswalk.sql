-- uses: crosswalk_points, build_crosswalks
WITH citizens AS (
    SELECT vintage, source_id, target_id, sum(if(p.adult_citizens >= 0, p.adult_citizens, 0))::BIGINT AS adult_citizens,
           sum(if(p.adult_citizens >= 0, 0, population))::BIGINT AS unknown_population
    FROM crosswalk_points p
    GROUP BY ALL
)
SELECT vintage, source_id, target_id, fraction, adult_citizens, unknown_population,
       adult_citizens / nullif(sum(adult_citizens) OVER (PARTITION BY vintage, source_id), 0) AS electorate_fraction
FROM build_crosswalks JOIN citizens USING (vintage, source_id, target_id)
