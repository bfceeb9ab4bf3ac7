WITH converted AS (
    SELECT 'mutations' AS table_name, idg, try_cast(idg AS INTEGER) AS idg_int,
           try_cast(idmutation AS INTEGER) AS idmutation_int,
           CASE WHEN abs(round(valeur_fonciere * 100)) < 1e15
                THEN (round(valeur_fonciere * 100)::BIGINT * 0.01)::DECIMAL(15, 2) END AS amount
    FROM staged_mutations
    UNION ALL
    SELECT 'classes', idg, try_cast(idg AS INTEGER), NULL,
           CASE WHEN abs(round(surface * 100)) < 1e12
                THEN (round(surface * 100)::BIGINT * 0.01)::DECIMAL(12, 2) END
    FROM staged_classes
)
SELECT *, idg_int IS NOT NULL AND amount IS NOT NULL
          AND (table_name = 'classes' OR idmutation_int IS NOT NULL) AS fits
FROM converted
