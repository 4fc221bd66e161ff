WITH q AS (SELECT patient, pos, alternative FROM variant_calls WHERE filters = 'PASS' AND allele_num <= 2 AND gene_symbol IS NOT NULL AND chr = '22' AND patient NOT IN (SELECT patient FROM sample_rejects)),
cohort AS (SELECT DISTINCT patient FROM q ORDER BY patient LIMIT 50),
a AS (SELECT patient, pos, min(alternative) AS allele FROM q WHERE patient IN (SELECT patient FROM cohort) GROUP BY patient, pos),
el AS (SELECT patient, row_number() OVER (ORDER BY patient) - 1 AS id FROM cohort),
cnt AS (SELECT patient, count(*) AS n FROM a GROUP BY patient),
sh AS (SELECT x.patient AS p1, y.patient AS p2, count(*) AS s, count(*) FILTER (WHERE x.allele = y.allele) AS m FROM a x JOIN a y ON x.pos = y.pos GROUP BY 1, 2),
raw AS (SELECT e1.id AS id1, e2.id AS id2, CASE WHEN e1.id = e2.id THEN 0.0 ELSE -coalesce((c1.n + c2.n - sh.s - sh.m) / (c1.n + c2.n - sh.s), 1.0) END AS raw FROM el e1 JOIN el e2 ON TRUE JOIN cnt c1 ON c1.patient = e1.patient JOIN cnt c2 ON c2.patient = e2.patient LEFT JOIN sh ON sh.p1 = e1.patient AND sh.p2 = e2.patient),
mn AS (SELECT min(raw) AS lo FROM raw)
SELECT CAST(id1 AS BIGINT) AS id1, CAST(id2 AS BIGINT) AS id2, CASE WHEN lo = 0 THEN 1.0 ELSE raw / (-lo) + 1.0 END AS sim FROM raw, mn
