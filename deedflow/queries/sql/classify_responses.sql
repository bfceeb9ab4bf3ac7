WITH judged AS (
    SELECT *, status = 403 AND regexp_matches(body, pattern) AS oversize
    FROM (
        SELECT *, '^\s*\{"message":"Surface\s+([^\n]*?)\s+du\s+GeoJSON\s+trop\s+grande"\}' AS pattern
        FROM responses
    )
)
SELECT response_id,
       CASE WHEN status = 200 THEN 'ok'
            WHEN status IN (402, 501) AND attempt = 1 THEN 'retry'
            WHEN oversize THEN 'split'
            ELSE 'drop' END AS action,
       CASE WHEN oversize THEN regexp_extract(body, pattern, 1) END AS reported_area
FROM judged
