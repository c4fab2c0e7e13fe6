-- The patient table after each updated patient's latest extract has replaced their rows.
SELECT * FROM patient WHERE mrn NOT IN (SELECT mrn FROM patient_update)
UNION ALL
SELECT * EXCLUDE (extract_date)
FROM patient_update
QUALIFY extract_date = max(extract_date) OVER (PARTITION BY mrn)
