-- Record numbers that score as one person.
-- uses: joined_rows=same_ssn_patient_rows scored_rows
SELECT mrn AS mrn_a, other_mrn AS mrn_b, max(wms) AS wms
FROM scored_rows
WHERE wms > 50
GROUP BY ALL
