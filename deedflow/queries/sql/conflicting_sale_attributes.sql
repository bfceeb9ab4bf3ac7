WITH votes AS (
    SELECT idmutation, column_name, cell, count(*) AS uses
    FROM (SELECT idmutation, vefa::VARCHAR AS vefa, typologie, datemut::VARCHAR AS datemut, nature
          FROM published_mutations WHERE idmutation IS NOT NULL)
    UNPIVOT (cell FOR column_name IN (vefa, typologie, datemut, nature))
    GROUP BY ALL
)
SELECT idmutation, column_name, count(*) AS distinct_values, first(cell ORDER BY uses DESC, cell) AS majority_value,
       (sum(uses) - max(uses))::BIGINT AS dissenting_rows
FROM votes
GROUP BY idmutation, column_name
HAVING count(*) > 1
