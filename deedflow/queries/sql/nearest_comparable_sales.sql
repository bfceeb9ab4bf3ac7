WITH sales AS (
    SELECT * FROM sale_points
    WHERE isfinite(x) AND isfinite(y) AND datemut IS NOT NULL AND typologie IS NOT NULL AND valeurfonc > 1
),
pairs AS (
    SELECT a.idmutation, b.idmutation AS comparable_id, b.valeurfonc AS comparable_price,
           (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS squared
    FROM sales a JOIN sales b
      ON a.typologie = b.typologie AND b.x BETWEEN a.x - 0.011 AND a.x + 0.011
     AND b.datemut BETWEEN a.datemut - 730 AND a.datemut - 1
)
SELECT idmutation, row_number() OVER (PARTITION BY idmutation ORDER BY squared, comparable_id)::INTEGER AS nearness,
       comparable_id, comparable_price, sqrt(squared) AS distance
FROM pairs
WHERE squared <= 1e-4
QUALIFY nearness <= 5
