WITH pairs AS (SELECT DISTINCT patient, cadd_phred, snpeff_impact FROM variant_calls WHERE consensus_maf < 0.01 AND cadd_phred IS NOT NULL),
stats AS (SELECT patient, avg(cadd_phred) AS cadd_mean, coalesce(var_samp(cadd_phred), 0.0) AS cadd_var, count(*) FILTER (WHERE cadd_phred > 17) AS n_high FROM pairs GROUP BY patient)
SELECT 0 AS dim, min(cadd_mean) AS lo, max(cadd_mean) AS hi FROM stats UNION ALL SELECT 1, min(cadd_var), max(cadd_var) FROM stats UNION ALL SELECT 2, CAST(min(n_high) AS DOUBLE), CAST(max(n_high) AS DOUBLE) FROM stats
