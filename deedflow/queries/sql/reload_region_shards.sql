WITH versions AS (
    SELECT shard, max(folder) AS folder, count(DISTINCT folder) > 1 AS reloaded
    FROM staged_mutations
    GROUP BY shard
),
children AS (SELECT folder, shard, count(*) AS class_rows FROM staged_classes GROUP BY ALL)
SELECT shard, folder, reloaded, count(*) AS mutation_rows, coalesce(max(class_rows), 0) AS class_rows,
       count(DISTINCT idmutation) AS sales
FROM versions JOIN staged_mutations USING (folder, shard) LEFT JOIN children USING (folder, shard)
GROUP BY shard, folder, reloaded
