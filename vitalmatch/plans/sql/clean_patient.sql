-- The distinct cleaned patient rows.
-- uses: patient_rows
SELECT DISTINCT
    mrn, id, last_name, first_name, ehr_lname, ehr_fname, ehr_mname, ehr_sex, birth_date, ehr_dob,
    add_line_1, ehr_house_number, ehr_street, ehr_zip, ssn, ehr_ssn, ehr_death_date,
    max_contact_dt, enc_type
FROM patient_rows
