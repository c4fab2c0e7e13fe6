-- Patient rows without an SSN beside the deaths that could score 40 with them. If neither the
-- house number nor the birth date agrees, 39 is the most.
-- uses: clean_patient dated_registry
SELECT p.* EXCLUDE (ssn), d.*
FROM clean_patient AS p JOIN dated_registry AS d ON ehr_house_number = house_number
WHERE ehr_ssn IS NULL
UNION
SELECT p.* EXCLUDE (ssn), d.*
FROM clean_patient AS p JOIN dated_registry AS d ON ehr_dob = born_on
WHERE ehr_ssn IS NULL
