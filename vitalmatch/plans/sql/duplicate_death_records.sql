-- Decedents with several registry rows.
-- uses: death_registry
SELECT
    ssn, lname, fname, dob,
    count(*) AS n_records,
    count(DISTINCT filename) AS n_files,
    count(*) FILTER (state_final = 'Y') AS n_final,
    count(DISTINCT death_date) AS n_death_dates,
    count(DISTINCT nullif(underlying_cause_of_death, '')) AS n_causes,
    count(*) FILTER (coalesce(underlying_cause_of_death, '') = '') AS n_without_cause
FROM death_registry
GROUP BY ssn, lname, fname, dob
HAVING n_records > 1
