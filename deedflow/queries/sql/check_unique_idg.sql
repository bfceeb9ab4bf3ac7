SELECT idg, sum(copies)::BIGINT AS occurrences, count(*) AS versions
FROM (SELECT *, count(*) AS copies FROM published_mutations WHERE idg IS NOT NULL GROUP BY ALL)
GROUP BY idg
HAVING sum(copies) > 1
