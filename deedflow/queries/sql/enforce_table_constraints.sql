WITH counted (table_name, column_name, rule, violations) AS (
    SELECT 'mutations', 'idg', 'not_null', count(*) - count(idg) FROM published_mutations
    UNION ALL
    SELECT 'mutations', 'idpar', 'not_null', count(*) - count(idpar) FROM published_mutations
    UNION ALL
    SELECT 'mutations', 'idmutation', 'not_null', count(*) - count(idmutation) FROM published_mutations
    UNION ALL
    SELECT 'mutations', 'vefa', 'not_null', count(*) - count(vefa) FROM published_mutations
    UNION ALL
    SELECT 'mutations', 'datemut', 'not_null', count(*) - count(datemut) FROM published_mutations
    UNION ALL
    SELECT 'mutations', 'valeur_fonciere', 'not_null', count(*) - count(valeur_fonciere) FROM published_mutations
    UNION ALL
    SELECT 'classes', 'idg', 'not_null', count(*) - count(idg) FROM published_classes
    UNION ALL
    SELECT 'classes', 'libelle', 'not_null', count(*) - count(libelle) FROM published_classes
    UNION ALL
    SELECT 'classes', 'surface', 'not_null', count(*) - count(surface) FROM published_classes
    UNION ALL
    SELECT 'mutations', 'idg', 'primary_key', count(idg) - count(DISTINCT idg) FROM published_mutations
    UNION ALL
    SELECT 'classes', 'idg', 'foreign_key', count(idg) FROM published_classes ANTI JOIN published_mutations USING (idg)
    UNION ALL
    SELECT 'mutations', 'idg', 'int32_range', count(idg) - count(try_cast(idg AS INTEGER))
    FROM published_mutations
    UNION ALL
    SELECT 'mutations', 'idmutation', 'int32_range', count(idmutation) - count(try_cast(idmutation AS INTEGER))
    FROM published_mutations
    UNION ALL
    SELECT 'classes', 'idg', 'int32_range', count(idg) - count(try_cast(idg AS INTEGER))
    FROM published_classes
)
SELECT *, sum(violations) OVER () = 0 AS load_allowed FROM counted
