WITH deals AS (
    SELECT DISTINCT left(idpar, 2) AS department, upper(trim(commune, ' ')) AS commune, typologie,
           year(datemut)::INTEGER AS sale_year, idmutation, (valeur_fonciere * 100)::DOUBLE AS cents
    FROM published_mutations
    WHERE idmutation IS NOT NULL AND idpar IS NOT NULL AND commune IS NOT NULL AND typologie IS NOT NULL
      AND datemut IS NOT NULL AND valeur_fonciere > 1
),
years AS (
    SELECT department, commune, typologie, sale_year, count(*) AS deals, quantile_cont(cents, 0.25) / 100 AS q1_price,
           quantile_cont(cents, 0.5) / 100 AS median_price, quantile_cont(cents, 0.75) / 100 AS q3_price
    FROM deals
    GROUP BY ALL
)
SELECT years.*, years.median_price / earlier.median_price AS median_ratio
FROM years LEFT JOIN (SELECT * REPLACE (sale_year + 1 AS sale_year) FROM years) earlier
USING (department, commune, typologie, sale_year)
