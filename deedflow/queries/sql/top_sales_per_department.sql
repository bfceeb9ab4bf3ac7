WITH sales AS (
    SELECT idmutation, left(min(idpar), 2) AS department, min(datemut) AS datemut,
           sum(DISTINCT valeur_fonciere) AS price, count(DISTINCT idpar) AS parcels
    FROM published_mutations
    WHERE idmutation IS NOT NULL AND idpar IS NOT NULL AND datemut IS NOT NULL AND valeur_fonciere > 1
    GROUP BY idmutation
)
SELECT department, year(datemut)::INTEGER AS sale_year,
       row_number() OVER (PARTITION BY department, year(datemut) ORDER BY price DESC, idmutation)::INTEGER AS place,
       idmutation, price, parcels
FROM sales
QUALIFY place <= 10
