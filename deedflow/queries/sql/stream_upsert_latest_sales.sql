SELECT idmutation, idpar, idg, datemut, valeur_fonciere, make_timestamp(epoch_us(staged_at)) AS staged_at,
       count(*) OVER (PARTITION BY idmutation, idpar) AS rows_seen
FROM staged_mutations
QUALIFY row_number() OVER (
    PARTITION BY idmutation, idpar ORDER BY staged_at DESC, idg DESC, valeur_fonciere DESC, datemut DESC
) = 1
