SELECT call_id, patient, pos, alternative FROM variant_calls WHERE chr = '1' AND pos > 43830980 AND pos < 50310485
