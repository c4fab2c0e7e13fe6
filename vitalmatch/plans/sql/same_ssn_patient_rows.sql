-- Two patient rows with one personal SSN, the second standing in for a death.
-- uses: clean_patient
SELECT
    a.* EXCLUDE (ssn),
    b.mrn AS other_mrn,
    b.ehr_lname AS lname,
    b.ehr_fname AS fname,
    b.ehr_mname AS mname,
    b.ehr_sex AS sex,
    b.ehr_dob::VARCHAR AS dob,
    b.ehr_dob AS born_on,
    b.ehr_ssn AS ssn,
    b.ehr_zip AS zipcode,
    b.ehr_house_number AS house_number
FROM (
    SELECT * FROM clean_patient QUALIFY count(DISTINCT ehr_dob) OVER (PARTITION BY ehr_ssn) < 3
) AS a
JOIN clean_patient AS b ON a.ehr_ssn = b.ehr_ssn AND a.mrn < b.mrn
