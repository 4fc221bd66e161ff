WITH RECURSIVE q AS (SELECT DISTINCT patient, pos, alternative FROM variant_calls WHERE filters = 'PASS' AND allele_num <= 2 AND gene_symbol IS NOT NULL AND chr = '22'),
e AS (SELECT DISTINCT a.patient AS src, b.patient AS dst FROM q a JOIN q b ON a.pos = b.pos AND a.alternative = b.alternative),
reach(src, dst) AS (SELECT src, dst FROM e UNION SELECT r.src, e.dst FROM reach r JOIN e ON e.src = r.dst)
SELECT src AS id, min(dst) AS component FROM reach GROUP BY src
