WITH q AS (SELECT patient, pos, alternative FROM variant_calls WHERE filters = 'PASS' AND allele_num <= 2 AND gene_symbol IS NOT NULL AND chr = '22'),
p AS (SELECT DISTINCT patient FROM q), u AS (SELECT DISTINCT pos FROM q),
a AS (SELECT patient, pos, min(alternative) AS allele FROM q GROUP BY patient, pos)
SELECT p.patient, u.pos, a.allele FROM p CROSS JOIN u LEFT JOIN a ON a.patient = p.patient AND a.pos = u.pos
