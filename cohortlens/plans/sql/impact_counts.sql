WITH pairs AS (SELECT DISTINCT patient, cadd_phred, snpeff_impact FROM variant_calls WHERE consensus_maf < 0.01 AND cadd_phred IS NOT NULL)
SELECT patient, count(*) FILTER (WHERE snpeff_impact = 'HIGH') AS n_high, count(*) FILTER (WHERE snpeff_impact = 'MODERATE') AS n_moderate, count(*) FILTER (WHERE snpeff_impact = 'LOW') AS n_low, count(*) FILTER (WHERE snpeff_impact = 'MODIFIER') AS n_modifier FROM pairs GROUP BY patient
