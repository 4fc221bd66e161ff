SELECT patient, chr, pos, alternative FROM variant_calls WHERE patient = (SELECT min(patient) FROM variant_calls)
UNION ALL
SELECT patient, chr, pos, alternative FROM variant_calls WHERE patient = (SELECT max(patient) FROM variant_calls)
