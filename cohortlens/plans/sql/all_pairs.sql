WITH e AS (SELECT DISTINCT patient FROM variant_calls WHERE starts_with(patient, 'DDD'))
SELECT a.patient AS id1, b.patient AS id2 FROM e a JOIN e b ON a.patient < b.patient
