WITH RECURSIVE tiles AS (
    SELECT region_id, tile_path, count(*) AS replies,
           first(status ORDER BY fetched_at DESC, response_id DESC) AS last_status,
           CASE WHEN bool_or(status = 200) THEN 'served'
                WHEN bool_or(status = 403 AND regexp_matches(
                    body, '^\s*\{"message":"Surface\s+([^\n]*?)\s+du\s+GeoJSON\s+trop\s+grande"\}'
                )) THEN 'refused' END AS state
    FROM responses
    GROUP BY region_id, tile_path
),
needed AS (
    SELECT DISTINCT region_id, '' AS tile_path FROM responses
    UNION ALL
    SELECT region_id, tile_path || unnest(['0', '1'])
    FROM needed JOIN tiles USING (region_id, tile_path)
    WHERE state = 'refused'
)
SELECT region_id, tile_path, coalesce(replies, 0) AS replies, last_status,
       pow(0.5, length(tile_path)) AS region_share
FROM needed LEFT JOIN tiles USING (region_id, tile_path)
WHERE state IS NULL
