SELECT 'mutations' AS table_name, year(datemut)::INTEGER AS sale_year, count(*) AS row_count,
       count(DISTINCT idg) AS distinct_idg, coalesce(sum(valeur_fonciere), 0) AS amount_total
FROM published_mutations
GROUP BY sale_year
UNION ALL
SELECT 'classes', NULL, count(*), count(DISTINCT idg), coalesce(sum(surface), 0) FROM published_classes
