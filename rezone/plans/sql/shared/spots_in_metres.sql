-- Easting and northing in EPSG:25832 of every position in degrees, by Krüger's series.
-- uses: usable_points, zone_vertices
WITH spots AS (
    SELECT lon, lat FROM usable_points
    UNION
    SELECT own_x, own_y FROM zone_vertices WHERE srid = 4326
), ellipsoid AS (
    SELECT *, 1 / (2 * 298.257222101e0 - 1) AS n, 2 * sqrt(n) / (1 + n) AS e FROM spots
), conformal AS (
    SELECT *, sinh(asinh(tan(radians(lat))) - e * atanh(e * sin(radians(lat)))) AS tau, radians(lon - 9) AS turn
    FROM ellipsoid
), angles AS (
    SELECT *, atan2(tau, cos(turn)) AS xi, asinh(sin(turn) / sqrt(tau ^ 2 + cos(turn) ^ 2)) AS eta,
           0.9996e0 * 6378137 / (1 + n) * (1 + n ^ 2 / 4 + n ^ 4 / 64) AS radius,
           [n / 2 - 2 * n ^ 2 / 3 + 5 * n ^ 3 / 16 + 41 * n ^ 4 / 180 - 127 * n ^ 5 / 288,
            13 * n ^ 2 / 48 - 3 * n ^ 3 / 5 + 557 * n ^ 4 / 1440 + 281 * n ^ 5 / 630,
            61 * n ^ 3 / 240 - 103 * n ^ 4 / 140 + 15061 * n ^ 5 / 26880,
            49561 * n ^ 4 / 161280 - 179 * n ^ 5 / 168] AS alpha
    FROM conformal
)
SELECT lon, lat,
       500000 + radius * (eta + list_sum([alpha[j] * cos(2 * j * xi) * sinh(2 * j * eta) FOR j IN [1, 2, 3, 4]])) AS x,
       radius * (xi + list_sum([alpha[j] * sin(2 * j * xi) * cosh(2 * j * eta) FOR j IN [1, 2, 3, 4]])) AS y
FROM angles
