SELECT staged.*, earlier.idmutation AS previous_id, earlier.datemut AS previous_date,
       earlier.valeur_fonciere AS previous_price, (staged.datemut - earlier.datemut)::INTEGER AS days_since
FROM (SELECT DISTINCT idmutation, idpar, datemut FROM staged_mutations) staged
LEFT JOIN published_mutations earlier
  ON earlier.idpar = staged.idpar AND earlier.idmutation != staged.idmutation AND earlier.datemut < staged.datemut
QUALIFY row_number() OVER (
    PARTITION BY staged.idmutation, staged.idpar, staged.datemut
    ORDER BY earlier.datemut DESC, earlier.idmutation DESC, earlier.valeur_fonciere DESC NULLS LAST
) = 1
