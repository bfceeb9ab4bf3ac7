WITH land AS (
    SELECT idmutation, sum(surface) AS area
    FROM (SELECT DISTINCT idmutation, idpar, libelle, surface
          FROM published_mutations JOIN published_classes USING (idg) WHERE surface >= 1)
    GROUP BY idmutation
)
SELECT idmutation, min(datemut) AS datemut, count(DISTINCT idpar) AS parcels,
       count(DISTINCT idpar) FILTER (vendu) AS sold_parcels, count(DISTINCT valeur_fonciere) AS prices,
       sum(DISTINCT valeur_fonciere) AS price, coalesce(max(area), 0) AS land_area
FROM published_mutations LEFT JOIN land USING (idmutation)
WHERE idmutation IS NOT NULL
GROUP BY idmutation
