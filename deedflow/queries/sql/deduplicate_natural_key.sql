WITH kept AS (
    SELECT idmutation, idpar, datemut, valeur_fonciere, min(idg) AS idg, count(*) AS copies
    FROM published_mutations
    GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM published_classes WHERE published_classes.idg = kept.idg) AS class_rows
FROM kept
