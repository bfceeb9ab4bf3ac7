SELECT regexp_replace(region_id, '_[0-9]+$', '') AS source_file, count(DISTINCT region_id) AS regions,
       count(*) AS requests, count(*) FILTER (status = 200) AS served,
       count(*) FILTER (status = 403 AND regexp_matches(
           body, '^\s*\{"message":"Surface\s+([^\n]*?)\s+du\s+GeoJSON\s+trop\s+grande"\}'
       )) AS oversize,
       count(*) FILTER (status IN (402, 501)) AS throttled, max(length(tile_path))::INTEGER AS deepest_tile,
       served / requests AS served_share
FROM responses
GROUP BY source_file
