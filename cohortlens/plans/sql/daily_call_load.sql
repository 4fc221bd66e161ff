WITH f AS (SELECT call_id, arg_min(called_at, (loaded_at, called_at)) AS called_at, min(loaded_at) AS loaded_at FROM variant_calls WHERE call_id IS NOT NULL AND loaded_at IS NOT NULL GROUP BY call_id)
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, count(*) AS n_calls, count(*) FILTER (WHERE loaded_at > called_at + INTERVAL 7 DAY) AS n_late FROM f GROUP BY 1
