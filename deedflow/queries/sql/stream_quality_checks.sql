SELECT folder, count(*) AS rows_seen, count(DISTINCT idg) FILTER (uses > 1) AS repeated_ids,
       count(*) FILTER (length(codepostal) != 5) AS bad_postcodes,
       count(*) FILTER (isnan(valeur_fonciere) OR abs(valeur_fonciere) >= 1e13) AS oversize_prices,
       repeated_ids + bad_postcodes + oversize_prices = 0 AS passed
FROM (SELECT *, count(*) OVER (PARTITION BY folder, idg) AS uses FROM staged_mutations)
GROUP BY folder
