-- Patient and death rows with equal names and birth date, one of which has no SSN.
-- uses: clean_patient dated_registry
SELECT p.* EXCLUDE (ssn), d.*
FROM clean_patient AS p
JOIN dated_registry AS d ON ehr_lname = lname AND ehr_fname = fname AND ehr_dob = born_on
WHERE lname <> '' AND fname <> '' AND (ehr_ssn IS NULL OR d.ssn IS NULL)
