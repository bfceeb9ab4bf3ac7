WITH land AS (
    SELECT DISTINCT idmutation, idpar, left(idpar, 2) AS department, year(datemut)::INTEGER AS sale_year,
           lower(trim(libelle, ' ')) AS libelle, surface
    FROM published_mutations JOIN published_classes USING (idg)
    WHERE vendu AND idmutation IS NOT NULL AND idpar IS NOT NULL AND datemut IS NOT NULL
      AND libelle IS NOT NULL AND surface >= 1
)
SELECT (3 - grouping(department) - grouping(sale_year) - grouping(libelle))::INTEGER AS detail,
       department, sale_year, libelle, sum(surface) AS land_area,
       count(DISTINCT idmutation) AS sales, count(DISTINCT idpar) AS parcels
FROM land
GROUP BY ROLLUP (department, sale_year, libelle)
HAVING count(*) > 0
