WITH deals AS (
    SELECT DISTINCT idmutation, datemut, year(datemut)::INTEGER AS sale_year, typologie, nature, vefa, valeur_fonciere
    FROM published_mutations
    WHERE idmutation IS NOT NULL AND valeur_fonciere > 1
)
SELECT grouping(sale_year, typologie, nature)::INTEGER AS rolled_up, sale_year, typologie, nature, count(*) AS deals,
       sum(valeur_fonciere) AS turnover, count(*) FILTER (vefa) / count(*) AS off_plan_share
FROM deals
GROUP BY CUBE (sale_year, typologie, nature)
HAVING count(*) > 0
