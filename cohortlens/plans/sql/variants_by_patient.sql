SELECT patient, list_sort(list(DISTINCT {'pos': pos, 'alternative': alternative})) AS variants FROM variant_calls WHERE filters = 'PASS' AND allele_num <= 2 AND gene_symbol IS NOT NULL AND chr = '22' GROUP BY patient
