WITH parents AS (SELECT folder, shard, idg, count(*) AS mutation_rows FROM staged_mutations GROUP BY ALL),
children AS (SELECT folder, shard, idg, count(*) AS class_rows FROM staged_classes GROUP BY ALL)
SELECT folder, shard, idg,
       (SELECT coalesce(max(idg), -1) FROM published_mutations)
           + row_number() OVER (ORDER BY folder, shard, idg) AS new_idg,
       mutation_rows, coalesce(class_rows, 0) AS class_rows
FROM parents LEFT JOIN children USING (folder, shard, idg)
