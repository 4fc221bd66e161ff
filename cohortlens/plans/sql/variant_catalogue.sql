WITH l AS (SELECT DISTINCT ON (call_id) *, filters = 'PASS' AND allele_num <= 2 AS passes FROM variant_calls ORDER BY call_id, loaded_at DESC)
SELECT chr, pos, reference, alternative, count(DISTINCT patient) FILTER (WHERE passes AND patient LIKE 'DDD%') AS disease_carriers,
       count(DISTINCT patient) FILTER (WHERE passes AND patient NOT LIKE 'DDD%') AS healthy_carriers, max(loaded_at) AS last_change
FROM l GROUP BY ALL HAVING bool_or(passes)
