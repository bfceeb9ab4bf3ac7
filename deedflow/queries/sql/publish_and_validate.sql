WITH counted (table_name, column_name, check_name, failures) AS (
    SELECT 'mutations', 'idg', 'unique', count(idg) FROM (
        SELECT idg FROM published_mutations GROUP BY idg HAVING count(*) > 1
    )
    UNION ALL
    SELECT 'mutations', 'idg', 'not_null', count(*) - count(idg) FROM published_mutations
    UNION ALL
    SELECT 'mutations', 'idpar', 'not_null', count(*) - count(idpar) FROM published_mutations
    UNION ALL
    SELECT 'mutations', 'idmutation', 'not_null', count(*) - count(idmutation) FROM published_mutations
    UNION ALL
    SELECT 'mutations', 'vefa', 'not_null', count(*) - count(vefa) FROM published_mutations
    UNION ALL
    SELECT 'mutations', 'codepostal', 'text_length', count(*) FROM published_mutations WHERE length(codepostal) != 5
    UNION ALL
    SELECT 'classes', 'idg', 'not_null', count(*) - count(idg) FROM published_classes
    UNION ALL
    SELECT 'classes', 'libelle', 'not_null', count(*) - count(libelle) FROM published_classes
    UNION ALL
    SELECT 'classes', 'surface', 'not_null', count(*) - count(surface) FROM published_classes
    UNION ALL
    SELECT 'classes', 'surface', 'strict_positive', count(*) FROM published_classes WHERE surface < 1
)
SELECT *, failures = 0 AS passed FROM counted
