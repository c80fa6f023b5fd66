-- uses: redrawn_features
SELECT file_id, feature_no, vintage, source_id, srid, status, len(sound)::INT AS polygons,
       len(flatten(sound))::INT AS rings, len(flatten(flatten(sound)))::INT AS vertices
FROM (SELECT *, if(status = 'ok', geometry, NULL) AS sound FROM redrawn_features)
