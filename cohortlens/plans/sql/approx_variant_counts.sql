SELECT patient, count(DISTINCT (chr, pos, alternative)) AS n_variants FROM variant_calls GROUP BY patient
