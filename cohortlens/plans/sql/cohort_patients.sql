SELECT DISTINCT patient FROM variant_calls WHERE filters = 'PASS' AND allele_num <= 2 AND gene_symbol IS NOT NULL AND chr = '22' ORDER BY patient LIMIT 50
