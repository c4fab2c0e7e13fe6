-- The distinct scored pairs with the same SSN.
-- uses: row_pairs
SELECT DISTINCT * EXCLUDE (about) FROM row_pairs WHERE ehr_ssn = ssn
