WITH departments AS (
    SELECT left(idpar, 2) AS department, count(*) AS rows_checked,
           count(*) FILTER (length(idpar) != 14) AS idpar_length,
           count(*) FILTER (valeur_fonciere < 1) AS price_minimum,
           count(*) FILTER (datemut >= DATE '2025-08-15') AS before_cutoff,
           count(*) FILTER (NOT regexp_full_match(codepostal, '[0-9]{5}')) AS postcode_digits,
           count(idg) FILTER (vendu AND has_class IS NULL) AS sold_has_class
    FROM published_mutations LEFT JOIN (SELECT DISTINCT idg, true AS has_class FROM published_classes) USING (idg)
    GROUP BY department
)
SELECT department, check_name, rows_checked, failures, failures = 0 AS passed
FROM departments
UNPIVOT (failures FOR check_name IN (idpar_length, price_minimum, before_cutoff, postcode_digits, sold_has_class))
