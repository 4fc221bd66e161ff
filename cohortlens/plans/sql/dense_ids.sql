SELECT CAST(row_number() OVER (ORDER BY patient) - 1 AS BIGINT) AS id, patient AS name FROM (SELECT DISTINCT patient FROM variant_calls)
