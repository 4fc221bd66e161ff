WITH t AS (SELECT DISTINCT individual_id AS child, father_id AS father, mother_id AS mother FROM pedigree WHERE father_id <> '0' AND mother_id <> '0'),
c AS (SELECT DISTINCT patient FROM variant_calls)
SELECT child, father, mother, child IN (SELECT patient FROM c) AS child_called, father IN (SELECT patient FROM c) AS father_called, mother IN (SELECT patient FROM c) AS mother_called FROM t
