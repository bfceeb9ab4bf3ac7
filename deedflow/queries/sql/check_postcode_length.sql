SELECT idg, idmutation, commune, codepostal, length(codepostal)::INTEGER AS actual_length
FROM published_mutations
WHERE length(codepostal) != 5
