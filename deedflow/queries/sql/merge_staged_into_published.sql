WITH rounded AS (
    SELECT folder, idmutation, idpar, datemut,
           CASE WHEN abs(round(valeur_fonciere * 100)) < 1e15
                THEN (round(valeur_fonciere * 100)::BIGINT * 0.01)::DECIMAL(15, 2) END AS price
    FROM staged_mutations
),
incoming AS (
    SELECT DISTINCT idmutation, idpar, datemut, price AS valeur_fonciere
    FROM rounded
    WHERE price IS NOT NULL
    QUALIFY folder = max(folder) OVER (PARTITION BY idmutation)
)
SELECT *, CASE WHEN idmutation IN (SELECT idmutation FROM published_mutations)
               THEN 'replaced' ELSE 'inserted' END AS action
FROM incoming
UNION ALL
SELECT idmutation, idpar, datemut, valeur_fonciere, 'kept'
FROM published_mutations ANTI JOIN incoming USING (idmutation)
