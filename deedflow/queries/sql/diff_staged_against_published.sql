WITH staged AS (
    SELECT DISTINCT idmutation, idpar, datemut,
           CASE WHEN abs(round(valeur_fonciere * 100)) < 1e15
                THEN (round(valeur_fonciere * 100)::BIGINT * 0.01)::DECIMAL(15, 2) END AS price
    FROM staged_mutations
    QUALIFY folder = max(folder) OVER (PARTITION BY idmutation)
),
published AS (
    SELECT DISTINCT idmutation, idpar, datemut, valeur_fonciere FROM published_mutations WHERE idmutation IS NOT NULL
),
gained AS (SELECT idmutation, count(*) AS n FROM (FROM staged EXCEPT FROM published) GROUP BY ALL),
lost AS (SELECT idmutation, count(*) AS n FROM (FROM published EXCEPT FROM staged) GROUP BY ALL)
SELECT idmutation,
       CASE WHEN idmutation NOT IN (SELECT idmutation FROM published) THEN 'added'
            WHEN idmutation NOT IN (SELECT idmutation FROM staged) THEN 'not_staged'
            WHEN gained.n IS NULL AND lost.n IS NULL THEN 'unchanged'
            ELSE 'changed' END AS verdict,
       coalesce(gained.n, 0) AS only_staged, coalesce(lost.n, 0) AS only_published
FROM (SELECT idmutation FROM staged UNION SELECT idmutation FROM published)
LEFT JOIN gained USING (idmutation) LEFT JOIN lost USING (idmutation)
