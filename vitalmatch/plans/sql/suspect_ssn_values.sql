-- SSNs that occur with three or more birth dates.
-- uses: clean_patient death_registry
SELECT
    ehr_ssn,
    count(DISTINCT ehr_dob) AS n_birth_dates,
    count(DISTINCT mrn) AS n_patients,
    (SELECT count(*) FROM death_registry AS d WHERE d.ssn = ehr_ssn) AS n_death_rows
FROM clean_patient
WHERE ehr_ssn IS NOT NULL
GROUP BY ehr_ssn
HAVING n_birth_dates >= 3
