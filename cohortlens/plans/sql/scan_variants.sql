SELECT patient, chr, pos, alternative, filters, allele_num, gene_symbol, consensus_maf, cadd_phred, snpeff_impact, pathology FROM variant_calls
