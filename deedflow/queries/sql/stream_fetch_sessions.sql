WITH paused AS (
    SELECT region_id, tile_path, attempt, make_timestamp(epoch_us(fetched_at)) AS moment,
           moment > lag(moment) OVER (PARTITION BY region_id ORDER BY fetched_at) + INTERVAL 5 MINUTE AS opens
    FROM responses
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY region_id ORDER BY moment) AS burst FROM paused)
SELECT region_id, min(moment) AS session_start, max(moment) AS session_end, count(*) AS replies,
       count(DISTINCT tile_path) AS tiles, count(*) FILTER (attempt > 1) AS retries
FROM numbered
GROUP BY region_id, burst
