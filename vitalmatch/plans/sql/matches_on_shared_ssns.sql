-- Matches that would miss the cut without the points of a suspect SSN.
-- uses: matches suspect_ssn_values
SELECT DISTINCT
    mrn, ehr_ssn, n_birth_dates, ssn, lname, fname, dob, wms, wms - ssn_score AS wms_without_ssn
FROM matches JOIN suspect_ssn_values USING (ehr_ssn)
WHERE wms_without_ssn < 30
