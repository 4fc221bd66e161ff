WITH pairs AS (SELECT DISTINCT patient, cadd_phred, snpeff_impact FROM variant_calls WHERE filters = 'PASS' AND allele_num <= 2 AND gene_symbol IS NOT NULL AND chr = '22' AND cadd_phred IS NOT NULL)
SELECT patient, CASE WHEN starts_with(patient, 'DDD') THEN 'DDD' ELSE 'HX' END AS cohort, avg(cadd_phred) AS cadd_mean, coalesce(var_samp(cadd_phred), 0.0) AS cadd_var, count(*) FILTER (WHERE cadd_phred > 17) AS n_high FROM pairs GROUP BY patient
