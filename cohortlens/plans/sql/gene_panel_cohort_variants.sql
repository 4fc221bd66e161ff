SELECT DISTINCT patient, chr, pos, alternative, gene_symbol FROM variant_calls WHERE filters = 'PASS' AND allele_num <= 2 AND gene_symbol IS NOT NULL AND consensus_maf < 0.01 AND cadd_phred IS NOT NULL AND gene_symbol IN (SELECT gene_symbol FROM gene_lists)
