-- The candidates whose patient SSN is not one that several people carry.
-- uses: blocked_pairs suspect_ssn_values
SELECT *
FROM blocked_pairs
WHERE wms >= 30 AND ehr_ssn NOT IN (SELECT ehr_ssn FROM suspect_ssn_values)
