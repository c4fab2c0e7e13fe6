-- Encounter types with a contact after the linked death.
-- uses: patient_rows linked_deaths
SELECT
    mrn, enc_type, state_death_date, last_contact,
    (last_contact - state_death_date)::INT AS days_after,
    wms
FROM (SELECT mrn, enc_type, max(contacted_on) AS last_contact FROM patient_rows GROUP BY ALL)
JOIN linked_deaths USING (mrn)
WHERE last_contact > state_death_date
