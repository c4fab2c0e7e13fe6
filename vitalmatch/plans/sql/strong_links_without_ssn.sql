-- All links of 40 points or more from patients without an SSN.
-- uses: joined_rows=rows_without_ssn scored_rows
SELECT DISTINCT mrn, ssn, lname, fname, dob, death_date, wms FROM scored_rows WHERE wms >= 40
