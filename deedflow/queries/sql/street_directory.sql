WITH addresses AS (
    SELECT left(idpar, 2) AS department,
           trim(regexp_replace(upper(strip_accents(commune)), ' +', ' ', 'g'), ' ') AS commune,
           trim(regexp_replace(upper(strip_accents(voie)), ' +', ' ', 'g'), ' ') AS street,
           voie, idpar, idmutation, datemut
    FROM published_mutations
    WHERE idpar IS NOT NULL
)
SELECT department, commune, street, count(DISTINCT voie) AS spellings, count(DISTINCT idpar) AS parcels,
       count(DISTINCT idmutation) AS sales, max(datemut) AS last_sale
FROM addresses
WHERE commune != '' AND street != ''
GROUP BY ALL
