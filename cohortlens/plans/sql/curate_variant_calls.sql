WITH v AS (SELECT * FROM variant_calls WHERE call_id IS NOT NULL AND patient IS NOT NULL AND pos IS NOT NULL AND chr IN ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16','17','18','19','20','21','22','X','Y','MT') AND snpeff_impact IN ('HIGH', 'MODERATE', 'LOW', 'MODIFIER') AND (consensus_maf IS NULL OR consensus_maf BETWEEN 0 AND 1))
SELECT DISTINCT ON (call_id) * FROM v ORDER BY call_id, loaded_at DESC
