SELECT patient, pos, min(alternative) AS allele, count(DISTINCT alternative) AS n_alleles FROM variant_calls WHERE filters = 'PASS' AND allele_num <= 2 AND gene_symbol IS NOT NULL AND chr = '22' GROUP BY patient, pos
