-- Per sex and decade of birth, the known deaths that linkage finds.
-- uses: clean_patient patient_vital_status
SELECT
    ehr_sex,
    birth_decade,
    count(*) AS n_patients,
    count(*) FILTER (n_matches > 0) AS n_matched,
    count(ehr_death_date) AS n_known_dead,
    count(ehr_death_date) FILTER (n_matches > 0) AS n_known_matched,
    n_known_matched / nullif(n_known_dead, 0) AS capture_rate
FROM (
    SELECT
        mrn,
        if(count(DISTINCT nullif(ehr_sex, '')) = 1, max(ehr_sex), '') AS ehr_sex,
        (year(min(ehr_dob)) // 10 * 10)::INT AS birth_decade
    FROM clean_patient
    GROUP BY mrn
)
JOIN patient_vital_status USING (mrn)
GROUP BY ehr_sex, birth_decade
