WITH parents AS (
    SELECT folder, shard, idg, idmutation, idpar, datemut,
           CASE WHEN abs(round(valeur_fonciere * 100)) < 1e15
                THEN (round(valeur_fonciere * 100)::BIGINT * 0.01)::DECIMAL(15, 2) END AS price
    FROM staged_mutations
),
children AS (
    SELECT folder, idg,
           CASE WHEN abs(round(surface * 100)) < 1e12
                THEN (round(surface * 100)::BIGINT * 0.01)::DECIMAL(12, 2) END AS surface
    FROM staged_classes SEMI JOIN parents USING (folder, shard)
),
loads AS (
    SELECT folder, CASE
        WHEN folder IN (
            SELECT folder FROM parents
            WHERE folder || '/classes_' || shard || '.parquet' NOT IN (SELECT file_path FROM stage_files)
        ) THEN 'missing_twin'
        WHEN count(price) < count(*) OR folder IN (SELECT folder FROM children WHERE surface IS NULL)
            THEN 'out_of_range'
        WHEN count(DISTINCT idg) < count(*) THEN 'duplicate_idg'
        WHEN folder IN (SELECT folder FROM children ANTI JOIN parents USING (folder, idg)) THEN 'orphan_class'
        ELSE 'exported' END AS outcome
    FROM parents
    GROUP BY folder
),
exported AS (SELECT folder FROM loads WHERE outcome = 'exported'),
prices AS (SELECT folder, count(*) AS n, sum(price) AS total FROM parents JOIN exported USING (folder) GROUP BY ALL),
land AS (SELECT folder, count(*) AS n, sum(surface) AS total FROM children JOIN exported USING (folder) GROUP BY ALL)
SELECT folder, outcome, coalesce(prices.n, 0) AS mutation_rows, coalesce(land.n, 0) AS class_rows,
       coalesce(prices.total, 0) AS price_total, coalesce(land.total, 0) AS surface_total
FROM loads LEFT JOIN prices USING (folder) LEFT JOIN land USING (folder)
