SELECT patient, count(DISTINCT (chr, pos, alternative)) AS n_variants, count(DISTINCT (chr, pos, alternative)) FILTER (WHERE filters = 'PASS') AS n_pass, count(DISTINCT (chr, pos, alternative)) FILTER (WHERE consensus_maf < 0.01 AND cadd_phred IS NOT NULL) AS n_rare, count(DISTINCT (chr, pos, alternative)) FILTER (WHERE snpeff_impact = 'HIGH') AS n_high, count(DISTINCT (chr, pos, alternative)) FILTER (WHERE snpeff_impact = 'MODERATE') AS n_moderate, count(DISTINCT (chr, pos, alternative)) FILTER (WHERE snpeff_impact = 'LOW') AS n_low, count(DISTINCT (chr, pos, alternative)) FILTER (WHERE snpeff_impact = 'MODIFIER') AS n_modifier FROM variant_calls GROUP BY patient
