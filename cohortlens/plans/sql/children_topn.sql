SELECT DISTINCT individual_id AS child FROM pedigree WHERE father_id <> '0' ORDER BY child LIMIT 1000
