-- Each scored combination of rows: what a pair shows, and in one struct what is known about it.
-- uses: scored_rows
SELECT
    mrn, id, state_final, death_date, underlying_cause_of_death, COLUMNS('^cod[0-9]+$'),
    ehr_lname, lname, lname_dist, ehr_fname, fname, fname_dist, ehr_mname, mname, ehr_sex, sex,
    ehr_dob, dob, dob_dist, ehr_ssn, ssn, ssn_dist, ehr_zip, zipcode, zip_dist,
    ehr_house_number, house_number, house_dist, ehr_street, street, COLUMNS('_score$'), wms,
    struct_pack(ssn_exact, last4_diff_lname, last4_same_lname, died_on, decedent) AS about
FROM scored_rows
