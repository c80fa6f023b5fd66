WITH features AS (
    SELECT 'wkr' || vintage AS layer, feature_id, source_id AS zone_id, NULL::VARCHAR AS zone_name,
           NULL::VARCHAR AS state_code, srid, geometry
    FROM source_zones
    UNION ALL
    SELECT 'wkr2025', target_id, target_id, zone_name, state_code, srid, geometry FROM target_zones
    UNION ALL
    SELECT 'wkr2025_west', target_id, target_id, zone_name, state_code, srid, geometry
    FROM target_zones
    WHERE regexp_full_match(state_code, '0[1-9]|10')
)
SELECT * EXCLUDE (geometry, spots), coalesce(len(geometry), 0)::INT AS polygons, coalesce(len(spots), 0)::INT AS vertices,
       list_min([spot[1] FOR spot IN spots]) AS min_x, list_min([spot[2] FOR spot IN spots]) AS min_y,
       list_max([spot[1] FOR spot IN spots]) AS max_x, list_max([spot[2] FOR spot IN spots]) AS max_y
FROM (SELECT *, flatten(flatten(geometry)) AS spots FROM features)
