SELECT idg, idpar, datemut, row_number() OVER (PARTITION BY idg, idpar, datemut)::INTEGER AS copy_number
FROM published_mutations
QUALIFY copy_number > 1
