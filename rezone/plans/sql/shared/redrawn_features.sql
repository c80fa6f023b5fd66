-- Every feature of the boundary files with its status. An unreadable file stands as feature 0.
WITH files AS (
    SELECT *, try_cast(regexp_extract(file_name, '[0-9]{4}') AS INT) AS vintage,
           CASE WHEN json_valid(content) THEN content ELSE '{}' END::JSON AS document,
           coalesce(json_type(document, '$.features') = 'ARRAY', false) AS readable
    FROM boundary_files
), features AS (
    SELECT file_id, vintage, received_at, first_source_id,
           if(json_extract_string(document, '$.crs.properties.name') LIKE '%25832', 25832, 4326) AS srid,
           generate_subscripts(json_extract(document, '$.features[*]'), 1)::INT AS feature_no,
           unnest(json_extract(document, '$.features[*]')) AS feature
    FROM files
    WHERE readable
), typed AS (
    SELECT *, json_extract_string(feature, '$.properties.id') AS id,
           CASE WHEN regexp_full_match(id, '[0-9]{1,9}') THEN first_source_id + id::BIGINT - 1 END AS source_id,
           CASE json_extract_string(feature, '$.geometry.type')
               WHEN 'Polygon' THEN [try_cast(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][][])]
               WHEN 'MultiPolygon' THEN try_cast(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][][][])
           END AS geometry
    FROM features
)
SELECT file_id, feature_no, vintage, received_at, source_id, srid, geometry, CASE
    WHEN source_id IS NULL THEN 'no_id'
    WHEN coalesce(len(flatten(geometry)), 0) = 0 THEN 'not_polygon'
    WHEN list_bool_or([len(ring) < 4 FOR ring IN flatten(geometry)]) THEN 'short_ring'
    WHEN list_bool_or([ring[1] != ring[-1] FOR ring IN flatten(geometry)]) THEN 'open_ring'
    ELSE 'ok'
END AS status
FROM typed
UNION ALL
SELECT file_id, 0, vintage, received_at, NULL, NULL, NULL, 'unreadable' FROM files WHERE NOT readable
