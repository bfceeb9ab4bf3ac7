SELECT zoom, floor(x * pow(2, zoom))::BIGINT AS cell_x, floor(y * pow(2, zoom))::BIGINT AS cell_y,
       count(*) AS sales, sum(valeurfonc) AS price_total, median((valeurfonc * 100)::DOUBLE) / 100 AS median_price
FROM (SELECT *, unnest([3, 5, 7]) AS zoom FROM sale_points)
WHERE isfinite(x) AND isfinite(y) AND x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90 AND valeurfonc > 1
GROUP BY ALL
