WITH z AS (SELECT visit_id, CASE WHEN coalesce(stddev_samp(temperature) OVER (), 0.0) > 0.0 THEN (temperature - avg(temperature) OVER ()) / stddev_samp(temperature) OVER () ELSE 0.0 END AS temperature, CASE WHEN coalesce(stddev_samp(nausea) OVER (), 0.0) > 0.0 THEN (nausea - avg(nausea) OVER ()) / stddev_samp(nausea) OVER () ELSE 0.0 END AS nausea, CASE WHEN coalesce(stddev_samp(lumbar_pain) OVER (), 0.0) > 0.0 THEN (lumbar_pain - avg(lumbar_pain) OVER ()) / stddev_samp(lumbar_pain) OVER () ELSE 0.0 END AS lumbar_pain, CASE WHEN coalesce(stddev_samp(urine_pushing) OVER (), 0.0) > 0.0 THEN (urine_pushing - avg(urine_pushing) OVER ()) / stddev_samp(urine_pushing) OVER () ELSE 0.0 END AS urine_pushing, CASE WHEN coalesce(stddev_samp(micturition_pains) OVER (), 0.0) > 0.0 THEN (micturition_pains - avg(micturition_pains) OVER ()) / stddev_samp(micturition_pains) OVER () ELSE 0.0 END AS micturition_pains, CASE WHEN coalesce(stddev_samp(urethra_burning) OVER (), 0.0) > 0.0 THEN (urethra_burning - avg(urethra_burning) OVER ()) / stddev_samp(urethra_burning) OVER () ELSE 0.0 END AS urethra_burning FROM (SELECT visit_id, TRY_CAST(replace(temperature, ',', '.') AS DOUBLE) AS temperature, CASE WHEN nausea = 'no' THEN 0.0 ELSE 1.0 END AS nausea, CASE WHEN lumbar_pain = 'no' THEN 0.0 ELSE 1.0 END AS lumbar_pain, CASE WHEN urine_pushing = 'no' THEN 0.0 ELSE 1.0 END AS urine_pushing, CASE WHEN micturition_pains = 'no' THEN 0.0 ELSE 1.0 END AS micturition_pains, CASE WHEN urethra_burning = 'no' THEN 0.0 ELSE 1.0 END AS urethra_burning, CAST(CASE WHEN inflammation = 'yes' THEN 1 ELSE 0 END + 2 * CASE WHEN nephritis = 'yes' THEN 1 ELSE 0 END AS INTEGER) AS label FROM clinical_visits) WHERE temperature IS NOT NULL),
l AS (SELECT visit_id, unnest([temperature, nausea, lumbar_pain, urine_pushing, micturition_pains, urethra_burning]) AS x, unnest([0, 1, 2, 3, 4, 5]) AS d FROM z)
SELECT CAST(a.d AS INTEGER) AS i, CAST(b.d AS INTEGER) AS j, covar_samp(a.x, b.x) AS value FROM l a JOIN l b ON a.visit_id = b.visit_id GROUP BY a.d, b.d
