WITH l AS (SELECT DISTINCT ON (call_id) *, reference || alternative AS swap FROM variant_calls ORDER BY call_id, loaded_at DESC),
s AS (SELECT patient, count(*) AS n_calls, count(*) FILTER (WHERE filters = 'PASS') / count(*) AS pass_share, avg(read_depth) AS mean_depth,
             count(*) FILTER (WHERE swap IN ('AG', 'GA', 'CT', 'TC')) / nullif(count(*) FILTER (WHERE swap IN ('AC', 'CA', 'AT', 'TA', 'CG', 'GC', 'GT', 'TG')), 0) AS ts_tv FROM l GROUP BY 1),
m AS (SELECT patient, patient LIKE 'DDD%' AS disease, unnest([{'k': 'n_calls', 'v': n_calls::DOUBLE}, {'k': 'pass_share', 'v': pass_share}, {'k': 'mean_depth', 'v': mean_depth}, {'k': 'ts_tv', 'v': ts_tv}], recursive := true) FROM s),
d AS (SELECT patient, disease, k, abs(v - median(v) OVER (PARTITION BY disease, k)) AS gap FROM m WHERE v IS NOT NULL),
o AS (SELECT patient, k, gap > 3 * 1.4826 * median(gap) OVER (PARTITION BY disease, k) AS odd FROM d),
f AS (SELECT patient, list_sort(list(k)) AS outlier_in FROM o WHERE odd GROUP BY 1)
SELECT patient, n_calls, pass_share, mean_depth, ts_tv, coalesce(outlier_in, []), patient IN (SELECT patient FROM sample_rejects) FROM s LEFT JOIN f USING (patient)
