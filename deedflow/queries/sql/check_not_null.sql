SELECT * EXCLUDE (is_null) FROM (
    SELECT 'mutations' AS table_name, unnest(['idg', 'idpar', 'idmutation', 'vefa']) AS column_name,
           unnest([idg IS NULL, idpar IS NULL, idmutation IS NULL, vefa IS NULL]) AS is_null,
           idg, idpar AS label, valeur_fonciere AS amount
    FROM published_mutations
    UNION ALL
    SELECT 'classes', unnest(['idg', 'libelle', 'surface']), unnest([idg IS NULL, libelle IS NULL, surface IS NULL]),
           idg, libelle, surface
    FROM published_classes
)
WHERE is_null
