SELECT patient, cadd_phred, snpeff_impact FROM variant_calls WHERE consensus_maf < 0.01 AND cadd_phred IS NOT NULL
