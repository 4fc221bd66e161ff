WITH c AS (SELECT * FROM (SELECT visit_id, TRY_CAST(replace(temperature, ',', '.') AS DOUBLE) AS temperature, CASE WHEN nausea = 'no' THEN 0.0 ELSE 1.0 END AS nausea, CASE WHEN lumbar_pain = 'no' THEN 0.0 ELSE 1.0 END AS lumbar_pain, CASE WHEN urine_pushing = 'no' THEN 0.0 ELSE 1.0 END AS urine_pushing, CASE WHEN micturition_pains = 'no' THEN 0.0 ELSE 1.0 END AS micturition_pains, CASE WHEN urethra_burning = 'no' THEN 0.0 ELSE 1.0 END AS urethra_burning, CAST(CASE WHEN inflammation = 'yes' THEN 1 ELSE 0 END + 2 * CASE WHEN nephritis = 'yes' THEN 1 ELSE 0 END AS INTEGER) AS label FROM clinical_visits) WHERE temperature IS NOT NULL ORDER BY visit_id LIMIT 200),
l AS (SELECT visit_id, unnest([temperature, nausea, lumbar_pain, urine_pushing, micturition_pains, urethra_burning]) AS x, unnest([0, 1, 2, 3, 4, 5]) AS d FROM c),
j AS (SELECT a.visit_id AS id1, b.visit_id AS id2, a.x AS x, b.x AS y FROM l a JOIN l b ON a.d = b.d AND a.visit_id < b.visit_id),
s AS (SELECT id1, id2, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(y * y) AS syy, sum(x * y) AS sxy FROM j GROUP BY 1, 2)
SELECT id1, id2, CASE WHEN sxx - sx * sx / n <= 0 OR syy - sy * sy / n <= 0 THEN NULL ELSE (sxy - sx * sy / n) / sqrt((sxx - sx * sx / n) * (syy - sy * sy / n)) - 1.0 END AS value FROM s
