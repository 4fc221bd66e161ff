WITH q AS (SELECT patient, pos, alternative FROM variant_calls WHERE filters = 'PASS' AND allele_num <= 2 AND gene_symbol IS NOT NULL AND chr = '22' AND patient NOT IN (SELECT patient FROM sample_rejects)),
cohort AS (SELECT DISTINCT patient FROM q ORDER BY patient LIMIT 50),
a AS (SELECT patient, pos, min(alternative) AS allele FROM q WHERE patient IN (SELECT patient FROM cohort) GROUP BY patient, pos),
u AS (SELECT DISTINCT pos FROM a),
f AS (SELECT c.patient, u.pos, a.allele FROM cohort c CROSS JOIN u LEFT JOIN a ON a.patient = c.patient AND a.pos = u.pos)
SELECT patient AS id, flatten(list([CASE WHEN allele = 'A' THEN 1.0 ELSE 0.0 END, CASE WHEN allele = 'C' THEN 1.0 ELSE 0.0 END, CASE WHEN allele = 'T' THEN 1.0 ELSE 0.0 END, CASE WHEN allele = 'G' THEN 1.0 ELSE 0.0 END] ORDER BY pos)) AS features FROM f GROUP BY patient
