SELECT DISTINCT family_id, individual_id, father_id, mother_id, TRY_CAST(sex AS INTEGER) AS sex, TRY_CAST(affected AS INTEGER) AS affected FROM pedigree
