-- Faulty raw patient rows per fault.
-- uses: patient_rows
SELECT
    fault,
    count(mrn) AS n_faulty,
    count(DISTINCT mrn) AS n_patients,
    (SELECT count(*) FROM patient) AS n_rows
FROM unnest([
    'ssn_missing', 'ssn_placeholder', 'ssn_malformed', 'dob', 'sex', 'name', 'name_placeholder',
    'house_number', 'zip'
]) AS faults(fault)
LEFT JOIN patient_rows ON CASE fault
    WHEN 'ssn_missing' THEN ssn IS NULL
    WHEN 'ssn_placeholder' THEN ssn IS NOT NULL AND ehr_ssn IS NULL
    WHEN 'ssn_malformed' THEN ehr_ssn NOT SIMILAR TO '[0-9]{9}'
    WHEN 'dob' THEN ehr_dob IS NULL
    WHEN 'sex' THEN ehr_sex = ''
    WHEN 'name' THEN (ehr_lname <> '' AND ehr_fname <> '') IS NOT TRUE
    WHEN 'name_placeholder' THEN starts_with(ehr_lname, 'INITIAL')
    WHEN 'house_number' THEN coalesce(ehr_house_number, '') = ''
    WHEN 'zip' THEN (ehr_zip SIMILAR TO '[0-9]{5}') IS NOT TRUE
END
GROUP BY fault
