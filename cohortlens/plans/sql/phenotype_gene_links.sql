WITH g AS (SELECT DISTINCT patient, gene_symbol FROM variant_calls WHERE patient NOT IN (SELECT patient FROM sample_rejects)
           AND filters = 'PASS' AND allele_num <= 2 AND consensus_maf < 0.01 AND cadd_phred IS NOT NULL AND gene_symbol IS NOT NULL),
r AS (SELECT patient, arg_max(coalesce(hpo_terms, ''), (recorded_at, record_id)) AS t FROM phenotype_records GROUP BY 1),
u AS (SELECT DISTINCT patient, upper(trim(x)) AS term FROM (SELECT patient, unnest(string_split(t, ';')) AS x FROM r) WHERE trim(x) <> ''),
b AS (SELECT * FROM g JOIN u USING (patient)),
nt AS (SELECT term, count(DISTINCT patient) AS n_term FROM b GROUP BY 1),
ng AS (SELECT gene_symbol, count(DISTINCT patient) AS n_gene FROM b GROUP BY 1)
SELECT term, gene_symbol, count(*) AS n_both, n_term, n_gene, count(*) * (SELECT count(DISTINCT patient) FROM b) / (n_term * n_gene)
FROM b JOIN nt USING (term) JOIN ng USING (gene_symbol) GROUP BY term, gene_symbol, n_term, n_gene
