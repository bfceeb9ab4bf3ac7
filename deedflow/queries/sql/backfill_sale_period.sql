WITH incoming AS (
    SELECT folder, shard, idg, year(datemut) AS sale_year,
           CASE WHEN abs(round(valeur_fonciere * 100)) < 1e15
                THEN (round(valeur_fonciere * 100)::BIGINT * 0.01)::DECIMAL(15, 2) END AS price
    FROM staged_mutations
    QUALIFY count(*) OVER (PARTITION BY idg) = 1 AND price IS NOT NULL
        AND datemut >= DATE '2024-07-01' AND datemut < DATE '2025-08-15'
),
standing AS (
    SELECT idg, year(datemut) AS sale_year, valeur_fonciere AS price,
           coalesce(datemut >= DATE '2024-07-01' AND datemut < DATE '2025-08-15', false) AS leaves
    FROM published_mutations
),
parents AS (
    SELECT false AS is_new, idg, sale_year, price, leaves FROM standing
    UNION ALL
    SELECT true, idg, sale_year, price, false FROM incoming
),
children AS (
    SELECT false AS is_new, idg
    FROM published_classes ANTI JOIN (SELECT idg FROM standing GROUP BY idg HAVING bool_and(leaves)) USING (idg)
    UNION ALL
    SELECT true, idg
    FROM staged_classes JOIN incoming USING (folder, shard, idg) WHERE abs(round(surface * 100)) < 1e12
),
linked AS (
    SELECT sale_year, count(*) AS class_rows
    FROM children JOIN (SELECT DISTINCT is_new, idg, sale_year FROM parents WHERE NOT leaves) USING (is_new, idg)
    GROUP BY sale_year
)
SELECT parents.sale_year::INT AS sale_year,
       count(*) FILTER (leaves) AS deleted,
       count(*) FILTER (is_new) AS inserted,
       count(*) FILTER (NOT leaves) AS mutation_rows,
       coalesce(sum(price) FILTER (NOT leaves), 0) AS price_total,
       coalesce(max(class_rows), 0) AS class_rows,
       (SELECT count(*) FROM children) AS all_classes,
       bool_or(leaves OR is_new) AS rewritten
FROM parents LEFT JOIN linked ON parents.sale_year IS NOT DISTINCT FROM linked.sale_year
GROUP BY parents.sale_year
