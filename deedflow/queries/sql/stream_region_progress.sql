WITH served AS (
    SELECT DISTINCT region_id, tile_path FROM responses WHERE status = 200 AND regexp_full_match(tile_path, '[01]*')
),
counting AS (
    SELECT region_id, count(*) AS tiles, sum(pow(0.5, length(tile_path))) AS covered
    FROM served tile
    WHERE NOT EXISTS (
        SELECT * FROM served above
        WHERE above.region_id = tile.region_id AND above.tile_path != tile.tile_path
          AND starts_with(tile.tile_path, above.tile_path)
    )
    GROUP BY region_id
)
SELECT region_id, count(*) AS replies, coalesce(max(tiles), 0) AS tiles_served, coalesce(max(covered), 0) AS coverage,
       coverage = 1 AS is_complete, make_timestamp(epoch_us(max(fetched_at))) AS last_reply
FROM responses LEFT JOIN counting USING (region_id)
GROUP BY region_id
