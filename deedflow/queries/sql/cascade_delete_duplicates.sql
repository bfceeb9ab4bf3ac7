WITH doomed AS (SELECT idg FROM published_mutations GROUP BY idg, idpar, datemut HAVING count(*) > 1)
SELECT 'mutations' AS table_name, idg, idpar AS label, valeur_fonciere AS amount
FROM published_mutations ANTI JOIN doomed USING (idg)
UNION ALL
SELECT 'classes', idg, libelle, surface FROM published_classes ANTI JOIN doomed USING (idg)
