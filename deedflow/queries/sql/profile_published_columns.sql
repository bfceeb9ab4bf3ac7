WITH cells AS (
    SELECT 'mutations' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM published_mutations) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'classes', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM published_classes) UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(*)))
),
frequencies AS (
    SELECT table_name, name, cell, count(*) AS uses,
           CASE WHEN name NOT IN ('idg', 'idmutation', 'vefa', 'datemut', 'valeur_fonciere', 'vendu', 'surface')
                THEN length(cell)::INTEGER END AS width
    FROM cells
    GROUP BY table_name, name, cell
    UNION ALL
    SELECT 'mutations', column_name, NULL, 0, NULL FROM (DESCRIBE published_mutations)
    UNION ALL
    SELECT 'classes', column_name, NULL, 0, NULL FROM (DESCRIBE published_classes)
)
SELECT table_name, name AS column_name, sum(uses)::BIGINT AS row_count,
       coalesce(sum(uses) FILTER (cell IS NULL), 0)::BIGINT AS null_count, count(cell) AS distinct_count,
       coalesce(max(uses) FILTER (cell IS NOT NULL), 0) AS top_count, min(width) AS min_length, max(width) AS max_length
FROM frequencies
GROUP BY table_name, name
