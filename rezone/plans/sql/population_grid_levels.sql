-- uses: usable_points, spots_in_metres
SELECT cell_size, floor(x / cell_size)::BIGINT AS cell_x, floor(y / cell_size)::BIGINT AS cell_y, count(*) AS points,
       sum(p.population)::BIGINT AS population, sum(if(p.adult_citizens >= 0, p.adult_citizens, NULL))::BIGINT AS adult_citizens
FROM (SELECT *, unnest([100, 1000, 10000]) AS cell_size FROM usable_points JOIN spots_in_metres USING (lon, lat)) p
GROUP BY ALL
