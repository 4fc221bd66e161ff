SELECT visit_id, label FROM (SELECT visit_id, TRY_CAST(replace(temperature, ',', '.') AS DOUBLE) AS temperature, CASE WHEN nausea = 'no' THEN 0.0 ELSE 1.0 END AS nausea, CASE WHEN lumbar_pain = 'no' THEN 0.0 ELSE 1.0 END AS lumbar_pain, CASE WHEN urine_pushing = 'no' THEN 0.0 ELSE 1.0 END AS urine_pushing, CASE WHEN micturition_pains = 'no' THEN 0.0 ELSE 1.0 END AS micturition_pains, CASE WHEN urethra_burning = 'no' THEN 0.0 ELSE 1.0 END AS urethra_burning, CAST(CASE WHEN inflammation = 'yes' THEN 1 ELSE 0 END + 2 * CASE WHEN nephritis = 'yes' THEN 1 ELSE 0 END AS INTEGER) AS label FROM clinical_visits)
