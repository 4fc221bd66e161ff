SELECT DISTINCT patient, CAST(CASE WHEN starts_with(patient, 'DDD') THEN 1 ELSE 0 END AS INTEGER) AS label FROM variant_calls
