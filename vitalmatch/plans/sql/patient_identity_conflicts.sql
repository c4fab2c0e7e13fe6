-- Identity fields with several values under one record number.
-- uses: clean_patient
SELECT
    mrn,
    field_name,
    count(DISTINCT text) AS n_values,
    min(text) AS least_value,
    max(text) AS greatest_value
FROM (SELECT * REPLACE (ehr_dob::VARCHAR AS ehr_dob) FROM clean_patient)
UNPIVOT (text FOR field_name IN (id, ehr_lname, ehr_fname, ehr_sex, ehr_dob, ehr_ssn))
WHERE text <> ''
GROUP BY mrn, field_name
HAVING n_values > 1
