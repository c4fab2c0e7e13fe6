-- Rows and patients at each stage.
-- uses: matches
SELECT 'patient_raw' AS stage, count(*) AS n_rows, count(DISTINCT mrn) AS n_patients FROM patient
UNION ALL SELECT 'patient_clean', count(*), count(DISTINCT mrn) FROM clean_patient
UNION ALL SELECT 'death_raw', count(*), NULL FROM death_rows
UNION ALL SELECT 'death_clean', count(*), NULL FROM dated_registry
UNION ALL SELECT 'paired', count(*), count(DISTINCT mrn) FROM blocked_pairs
UNION ALL SELECT 'candidates', count(*), count(DISTINCT mrn) FROM candidates
UNION ALL SELECT 'best', count(*), count(DISTINCT mrn) FROM best_pairs
UNION ALL SELECT 'matches', count(*), count(DISTINCT mrn) FROM matches
