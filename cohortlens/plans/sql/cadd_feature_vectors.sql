WITH pairs AS (SELECT DISTINCT patient, cadd_phred, snpeff_impact FROM variant_calls WHERE consensus_maf < 0.01 AND cadd_phred IS NOT NULL AND patient NOT IN (SELECT patient FROM sample_rejects)),
stats AS (SELECT patient, avg(cadd_phred) AS cadd_mean, coalesce(var_samp(cadd_phred), 0.0) AS cadd_var, count(*) FILTER (WHERE cadd_phred > 17) AS n_high FROM pairs GROUP BY patient),
points AS (SELECT patient AS id, CASE WHEN coalesce(stddev_samp(cadd_mean) OVER (), 0.0) > 0.0 THEN (cadd_mean - avg(cadd_mean) OVER ()) / stddev_samp(cadd_mean) OVER () ELSE 0.0 END AS x0, CASE WHEN coalesce(stddev_samp(cadd_var) OVER (), 0.0) > 0.0 THEN (cadd_var - avg(cadd_var) OVER ()) / stddev_samp(cadd_var) OVER () ELSE 0.0 END AS x1, CASE WHEN coalesce(stddev_samp(CAST(n_high AS DOUBLE)) OVER (), 0.0) > 0.0 THEN (CAST(n_high AS DOUBLE) - avg(CAST(n_high AS DOUBLE)) OVER ()) / stddev_samp(CAST(n_high AS DOUBLE)) OVER () ELSE 0.0 END AS x2 FROM stats)
SELECT id, [x0, x1, x2] AS features FROM points
