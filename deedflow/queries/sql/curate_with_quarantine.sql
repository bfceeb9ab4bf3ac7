WITH parents AS (
    SELECT 'mutations' AS table_name, folder, shard, idg,
           CASE WHEN abs(round(valeur_fonciere * 100)) < 1e15
                THEN (round(valeur_fonciere * 100)::BIGINT * 0.01)::DECIMAL(15, 2) END AS amount,
           CASE WHEN amount IS NULL THEN 'out_of_range'
                WHEN count(*) OVER (PARTITION BY idg) > 1 THEN 'duplicate_idg'
                ELSE 'exported' END AS outcome
    FROM staged_mutations
),
children AS (
    SELECT 'classes', folder, shard, idg,
           CASE WHEN abs(round(surface * 100)) < 1e12
                THEN (round(surface * 100)::BIGINT * 0.01)::DECIMAL(12, 2) END AS area,
           CASE WHEN area IS NULL THEN 'out_of_range' ELSE coalesce(outcome, 'no_parent') END
    FROM staged_classes LEFT JOIN (FROM parents WHERE outcome = 'exported') USING (folder, shard, idg)
)
SELECT * FROM parents UNION ALL SELECT * FROM children
