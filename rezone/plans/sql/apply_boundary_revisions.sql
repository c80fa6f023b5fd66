-- uses: redrawn_features
WITH winners AS (
    SELECT vintage, source_id, file_id, len(flatten(flatten(geometry))) AS new_vertices
    FROM redrawn_features
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY vintage, source_id ORDER BY received_at DESC, file_id DESC, feature_no DESC) = 1
), stored AS (
    SELECT vintage, source_id, count(*) AS old_features, sum(len(flatten(flatten(geometry)))) AS old_vertices
    FROM source_zones
    WHERE source_id IS NOT NULL
    GROUP BY ALL
)
SELECT vintage, source_id,
       CASE WHEN file_id IS NULL THEN 'kept' WHEN old_features IS NULL THEN 'inserted' ELSE 'replaced' END AS action,
       file_id, if(file_id IS NULL, old_features, 1) AS features, coalesce(new_vertices, old_vertices, 0)::BIGINT AS vertices
FROM stored FULL JOIN winners USING (vintage, source_id)
