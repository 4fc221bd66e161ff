WITH c AS (SELECT * FROM variant_calls WHERE patient NOT IN (SELECT patient FROM sample_rejects)),
s AS (SELECT count(DISTINCT patient) FILTER (WHERE patient LIKE 'DDD%') AS d, count(DISTINCT patient) FILTER (WHERE patient NOT LIKE 'DDD%') AS h FROM c),
g AS (SELECT gene_symbol, count(DISTINCT patient) FILTER (WHERE patient LIKE 'DDD%') AS dc, count(DISTINCT patient) FILTER (WHERE patient NOT LIKE 'DDD%') AS hc FROM c
      WHERE filters = 'PASS' AND allele_num <= 2 AND consensus_maf < 0.01 AND cadd_phred IS NOT NULL AND gene_symbol IS NOT NULL GROUP BY 1)
SELECT gene_symbol, dc, hc, 100.0 * dc / nullif(d, 0), 100.0 * hc / nullif(h, 0), (dc / nullif(d - dc, 0)) / nullif(hc / nullif(h - hc, 0), 0) FROM g, s
