-- Each patient's death date and where it is known from.
-- uses: patient_rows linked_deaths
SELECT
    mrn,
    ehr_death_date,
    coalesce(n_matches, 0) AS n_matches,
    state_death_date,
    coalesce(ehr_death_date, state_death_date) AS death_date,
    if(
        ehr_death_date IS NULL,
        if(n_matches > 0, 'state', 'none'),
        if(n_matches > 0, 'both', 'ehr')
    ) AS known_from
FROM (SELECT mrn, min(ehr_died_on) AS ehr_death_date FROM patient_rows GROUP BY mrn)
LEFT JOIN linked_deaths USING (mrn)
