WITH pairs AS (SELECT DISTINCT patient, cadd_phred, snpeff_impact FROM variant_calls WHERE consensus_maf < 0.01 AND cadd_phred IS NOT NULL),
stats AS (SELECT patient, avg(cadd_phred) AS cadd_mean, coalesce(var_samp(cadd_phred), 0.0) AS cadd_var, count(*) FILTER (WHERE cadd_phred > 17) AS n_high FROM pairs GROUP BY patient)
SELECT count(*) FILTER (WHERE cadd_mean BETWEEN 10 AND 20 AND cadd_var BETWEEN 0 AND 100 AND n_high BETWEEN 0 AND 50) AS n, count(*) AS n_total FROM stats
