WITH replies AS (
    SELECT * FROM responses
    QUALIFY row_number() OVER (PARTITION BY region_id, tile_path, attempt ORDER BY response_id) = 1
),
tiles AS (
    SELECT region_id, tile_path,
           CASE WHEN bool_or(attempt = 1 AND status IN (402, 501)) THEN 2 ELSE 1 END AS attempt
    FROM replies
    GROUP BY region_id, tile_path
)
SELECT region_id, tile_path, attempt AS attempts, response_id, status,
       coalesce(status = 200, false) AS succeeded, length(body)::INTEGER AS body_length
FROM tiles LEFT JOIN replies USING (region_id, tile_path, attempt)
