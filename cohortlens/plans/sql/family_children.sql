SELECT DISTINCT individual_id AS child, father_id AS father, mother_id AS mother FROM pedigree WHERE father_id <> '0'
