SELECT call_id, patient, pos, alternative FROM variant_calls WHERE patient IN (SELECT individual_id FROM pedigree WHERE father_id <> '0')
