WITH parents AS (
    SELECT folder, shard, idg,
           CASE WHEN abs(round(valeur_fonciere * 100)) < 1e15
                THEN (round(valeur_fonciere * 100)::BIGINT * 0.01)::DECIMAL(15, 2) END AS amount
    FROM staged_mutations QUALIFY count(*) OVER (PARTITION BY idg) = 1 AND amount IS NOT NULL
),
children AS (
    SELECT idg, CASE WHEN abs(round(surface * 100)) < 1e12
                     THEN (round(surface * 100)::BIGINT * 0.01)::DECIMAL(12, 2) END AS area
    FROM staged_classes SEMI JOIN parents USING (folder, shard, idg)
),
loads (load, table_name, idg, amount) AS (
    SELECT 'published', 'mutations', idg, valeur_fonciere FROM published_mutations
    UNION ALL SELECT 'published', 'classes', idg, surface FROM published_classes
    UNION ALL SELECT 'curated', 'mutations', idg, amount FROM parents
    UNION ALL SELECT 'curated', 'classes', idg, area FROM children WHERE area IS NOT NULL
),
violations AS (
    SELECT idg FROM published_mutations
    QUALIFY count(*) OVER (PARTITION BY idg) > 1 OR try_cast(idg AS INTEGER) IS NULL
        OR try_cast(idmutation AS INTEGER) IS NULL OR idpar IS NULL OR vefa IS NULL OR datemut IS NULL
        OR valeur_fonciere IS NULL
    UNION ALL SELECT idg FROM published_classes WHERE libelle IS NULL OR surface IS NULL
    UNION ALL SELECT idg FROM published_classes ANTI JOIN published_mutations USING (idg)
),
phases (phase, load) AS (
    VALUES (1, 'published'), (2, 'curated')
    UNION ALL SELECT 3, if(count(*) = 0, 'published', 'curated') FROM violations
),
readings AS (
    SELECT *, unnest(['mutations', 'classes']) AS table_name
    FROM (SELECT *, unnest(['view', 'path']) AS reader FROM phases)
)
SELECT phase, reader, table_name, count(loads.load) AS row_count, count(DISTINCT idg) AS distinct_idg,
       coalesce(sum(amount), 0)::DECIMAL(38, 2) AS amount_total
FROM readings LEFT JOIN loads USING (load, table_name)
GROUP BY ALL
