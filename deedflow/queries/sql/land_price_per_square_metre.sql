WITH usable AS (
    SELECT * FROM published_mutations
    WHERE idmutation IS NOT NULL AND idpar IS NOT NULL AND typologie IS NOT NULL AND valeur_fonciere > 1
),
sales AS (
    SELECT idmutation, left(min(idpar), 2) AS department, min(typologie) AS typologie,
           sum(DISTINCT valeur_fonciere) AS price
    FROM usable
    GROUP BY idmutation
),
land AS (
    SELECT idmutation, sum(surface) AS area
    FROM (SELECT DISTINCT idmutation, idpar, libelle, surface
          FROM usable JOIN published_classes USING (idg) WHERE libelle IS NOT NULL AND surface >= 1)
    GROUP BY idmutation
)
SELECT department, typologie, count(*) AS sales, sum(area) AS land_area,
       sum(price)::DOUBLE / sum(area)::DOUBLE AS pooled_price, median(price::DOUBLE / area::DOUBLE) AS median_price
FROM sales JOIN land USING (idmutation)
GROUP BY ALL
