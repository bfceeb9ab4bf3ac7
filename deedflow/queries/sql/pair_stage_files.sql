WITH candidates AS (
    SELECT file_path, split_part(file_path, '/', 1) AS folder,
           CASE WHEN regexp_full_match(file_path, '[^/]*/[^/]*[.]parquet')
                THEN split_part(file_path, '/', 2) END AS name
    FROM stage_files
),
files AS (
    SELECT *, CASE WHEN starts_with(name, 'mutations')
                   THEN folder || '/' || replace(name, 'mutations', 'classes') END AS twin_path
    FROM candidates
)
SELECT file_path,
       CASE WHEN twin_path IN (SELECT file_path FROM stage_files) THEN 'load'
            WHEN twin_path IS NOT NULL THEN 'missing_twin'
            WHEN file_path IN (SELECT twin_path FROM files) THEN 'twin'
            WHEN starts_with(name, 'classes') THEN 'unpaired'
            ELSE 'ignored' END AS verdict,
       twin_path
FROM files
