SELECT * EXCLUDE (folder, shard, staged_at)
FROM staged_mutations
WHERE valeur_fonciere <= 1e17 AND datemut < DATE '2025-08-15'
