WITH q AS (SELECT patient, pos, alternative FROM variant_calls WHERE filters = 'PASS' AND allele_num <= 2 AND gene_symbol IS NOT NULL AND chr = '22'),
d AS (SELECT DISTINCT patient FROM q WHERE starts_with(patient, 'DDD') ORDER BY patient LIMIT 50),
h AS (SELECT DISTINCT patient FROM q WHERE NOT starts_with(patient, 'DDD') ORDER BY patient LIMIT 50)
SELECT patient, CASE WHEN starts_with(patient, 'DDD') THEN 'DDD' ELSE 'HX' END AS cohort, count(DISTINCT (pos, alternative)) AS n_variants FROM q WHERE patient IN (SELECT patient FROM d UNION ALL SELECT patient FROM h) GROUP BY patient
