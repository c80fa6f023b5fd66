-- Every vertex of both zone tables, in the zone's own coordinates.
WITH zones AS (
    SELECT 'source' AS layer, feature_id, srid, geometry FROM source_zones
    UNION ALL
    SELECT 'target', target_id, srid, geometry FROM target_zones
), polygons AS (
    SELECT * EXCLUDE (geometry), generate_subscripts(geometry, 1)::INT AS polygon_no, unnest(geometry) AS rings FROM zones
), rings AS (
    SELECT * EXCLUDE (rings), generate_subscripts(rings, 1)::INT AS ring_no, unnest(rings) AS ring FROM polygons
), vertices AS (
    SELECT * EXCLUDE (ring), generate_subscripts(ring, 1)::INT AS vertex_no, unnest(ring) AS vertex FROM rings
)
SELECT * EXCLUDE (vertex), vertex[1] AS own_x, vertex[2] AS own_y
FROM vertices
