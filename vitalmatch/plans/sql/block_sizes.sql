-- Rows and row combinations per block of sex and SSN tail.
-- uses: clean_patient death_registry
SELECT
    *,
    n_patient_rows * n_death_rows AS n_pairs,
    n_pairs / sum(n_pairs) OVER () AS pair_share
FROM (
    SELECT ehr_sex AS sex, ehr_ssn[6:14] AS ssn_tail, count(ehr_lname) AS n_patient_rows
    FROM clean_patient
    GROUP BY ALL
)
JOIN (
    SELECT sex, ssn[6:14] AS ssn_tail, count(lname) AS n_death_rows FROM death_registry GROUP BY ALL
) USING (sex, ssn_tail)
WHERE n_patient_rows > 0 AND n_death_rows > 0
