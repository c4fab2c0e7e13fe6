-- The exact numbers of filled rows and different values of the identifying fields.
-- uses: clean_patient death_registry
SELECT side, field_name, count(text) AS n_filled, count(DISTINCT text) AS n_values
FROM (
    SELECT 'patient', ehr_ssn, ehr_lname, ehr_fname, ehr_dob::VARCHAR, ehr_zip, ehr_house_number
    FROM clean_patient
    UNION ALL
    SELECT 'death', ssn, lname, fname, dob, zipcode, house_number FROM death_registry
) AS sides(side, ssn, lname, fname, dob, zip, house)
UNPIVOT INCLUDE NULLS (text FOR field_name IN (ssn, lname, fname, dob, zip, house))
GROUP BY side, field_name
