SELECT call_id, patient, pos, alternative FROM variant_calls WHERE patient NOT IN (SELECT patient FROM sample_rejects WHERE patient IS NOT NULL)
