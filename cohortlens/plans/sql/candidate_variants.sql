WITH l AS (SELECT DISTINCT ON (call_id) * FROM variant_calls ORDER BY call_id, loaded_at DESC),
c AS (SELECT * FROM l WHERE patient NOT IN (SELECT patient FROM sample_rejects)),
p AS (SELECT * FROM c WHERE filters = 'PASS' AND allele_num <= 2),
h AS (SELECT chr, pos, reference, alternative, count(DISTINCT patient) AS n FROM p WHERE patient NOT LIKE 'DDD%' GROUP BY ALL),
s AS (SELECT patient, chr, pos, reference, alternative, gene_symbol, max(cadd_phred) AS cadd,
             coalesce(any_value(n) / nullif((SELECT count(DISTINCT patient) FROM c WHERE patient NOT LIKE 'DDD%'), 0), 0.0) AS share
      FROM p LEFT JOIN h USING (chr, pos, reference, alternative)
      WHERE patient LIKE 'DDD%' AND consensus_maf < 0.01 AND cadd_phred > 17 AND gene_symbol IS NOT NULL GROUP BY ALL),
f AS (SELECT *, rank() OVER (PARTITION BY patient ORDER BY cadd DESC) AS priority FROM s WHERE share < 0.01),
g AS (SELECT gene_symbol, list_sort(list(DISTINCT list_name)) AS lists FROM gene_lists GROUP BY 1)
SELECT patient, chr, pos, reference, alternative, gene_symbol, cadd, share, coalesce(lists, []), priority FROM f LEFT JOIN g USING (gene_symbol)
