-- Every cleaned patient row beside every registry row with the same SSN tail.
-- uses: clean_patient dated_registry
SELECT p.* EXCLUDE (ssn), d.*
FROM clean_patient AS p
JOIN dated_registry AS d ON p.ehr_ssn[6:14] = d.ssn[6:14]
