WITH k AS (SELECT DISTINCT patient, chr, pos, reference, alternative FROM variant_calls WHERE patient NOT IN (SELECT patient FROM sample_rejects)
           AND filters = 'PASS' AND allele_num <= 2 AND TRY_CAST(chr AS INT) BETWEEN 1 AND 22),
q AS (SELECT DISTINCT individual_id AS patient, super_population AS sp FROM population_panel JOIN population_groups USING (population) WHERE super_population IS NOT NULL),
n AS (SELECT * FROM k JOIN q USING (patient)),
m AS (SELECT sp, count(DISTINCT patient) AS m FROM n GROUP BY 1),
v AS (SELECT chr, pos, reference, alternative, (count(*) + 1) / ((SELECT sum(m) FROM m) + 2) AS p FROM n GROUP BY ALL),
c AS (SELECT chr, pos, reference, alternative, sp, count(*) AS c FROM n GROUP BY ALL),
f AS (SELECT v.chr, v.pos, v.reference, v.alternative, m.sp, (coalesce(c, 0) + 10 * p) / (m + 10) AS f FROM v CROSS JOIN m
      LEFT JOIN c ON (c.chr, c.pos, c.reference, c.alternative, c.sp) = (v.chr, v.pos, v.reference, v.alternative, m.sp)),
s AS (SELECT patient, sp, count(*) AS n_variants, sum(ln(f) - ln(1 - f)) + any_value(base) AS score
      FROM k JOIN f USING (chr, pos, reference, alternative) JOIN (SELECT sp, sum(ln(1 - f)) AS base FROM f GROUP BY 1) USING (sp) WHERE patient LIKE 'DDD%' GROUP BY 1, 2),
b AS (SELECT *, max(score) OVER (PARTITION BY patient) AS top FROM s)
SELECT patient, min(sp) FILTER (WHERE score >= top - 1e-6), exp(arg_min(score, sp) FILTER (WHERE score >= top - 1e-6) - any_value(top)) / sum(exp(score - top)), any_value(n_variants) FROM b GROUP BY 1
