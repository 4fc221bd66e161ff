WITH r AS (SELECT patient, arg_max(coalesce(hpo_terms, ''), (recorded_at, record_id)) AS t FROM phenotype_records
           WHERE patient LIKE 'DDD%' AND patient NOT IN (SELECT patient FROM sample_rejects) GROUP BY 1),
u AS (SELECT DISTINCT patient, upper(trim(x)) AS term FROM (SELECT patient, unnest(string_split(t, ';')) AS x FROM r) WHERE trim(x) <> ''),
w AS (SELECT term, ln((SELECT count(DISTINCT patient) FROM u) / count(*)) AS weight FROM u GROUP BY 1),
t AS (SELECT patient, term, weight FROM u JOIN w USING (term)),
own AS (SELECT patient, sum(weight) AS total FROM t GROUP BY 1),
g AS (SELECT DISTINCT patient, gene_symbol FROM variant_calls JOIN own USING (patient) WHERE filters = 'PASS' AND allele_num <= 2
      AND consensus_maf < 0.01 AND cadd_phred > 17 AND snpeff_impact IN ('HIGH', 'MODERATE') AND gene_symbol IS NOT NULL),
linked AS (SELECT a.patient AS id, b.patient AS match, list_sort(list(gene_symbol)) AS genes FROM g a JOIN g b USING (gene_symbol) WHERE a.patient <> b.patient GROUP BY 1, 2),
common AS (SELECT a.patient AS id, b.patient AS match, sum(a.weight) AS both_have FROM t a JOIN t b USING (term) GROUP BY 1, 2),
s AS (SELECT l.id, l.match, genes, coalesce(coalesce(both_have, 0.0) / nullif(greatest(a.total + b.total - coalesce(both_have, 0.0), 0.0), 0.0), 0.0) AS similarity
      FROM linked l LEFT JOIN common c ON c.id = l.id AND c.match = l.match JOIN own a ON a.patient = l.id JOIN own b ON b.patient = l.match)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY round(similarity, 9) DESC, match) AS rank, match, similarity, genes FROM s QUALIFY rank <= 10
