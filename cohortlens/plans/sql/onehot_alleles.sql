SELECT DISTINCT patient, pos, alternative, CASE WHEN alternative = 'A' THEN 1.0 ELSE 0.0 END AS a, CASE WHEN alternative = 'C' THEN 1.0 ELSE 0.0 END AS c, CASE WHEN alternative = 'T' THEN 1.0 ELSE 0.0 END AS t, CASE WHEN alternative = 'G' THEN 1.0 ELSE 0.0 END AS g FROM variant_calls WHERE filters = 'PASS' AND allele_num <= 2 AND gene_symbol IS NOT NULL AND chr = '22'
