SELECT coalesce(parent.folder, child.folder) AS folder, coalesce(parent.shard, child.shard) AS shard,
       coalesce(parent.idg, child.idg) AS idg,
       CASE WHEN child.idg IS NULL THEN 'no_class'
            WHEN parent.idg IS NULL THEN 'no_parent'
            ELSE 'matched' END AS verdict,
       idmutation, idpar, libelle, surface
FROM staged_mutations parent FULL JOIN staged_classes child
  ON child.folder = parent.folder AND child.shard = parent.shard AND child.idg = parent.idg
 AND epoch_us(child.staged_at) BETWEEN epoch_us(parent.staged_at) AND epoch_us(parent.staged_at) + 3600000000
