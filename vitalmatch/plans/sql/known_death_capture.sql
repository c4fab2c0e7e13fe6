-- Per year, the known deaths that linkage finds and the deaths that it adds.
-- uses: patient_vital_status
SELECT
    year(death_date)::INT AS death_year,
    count(*) FILTER (known_from = 'both') AS n_both,
    count(*) FILTER (known_from = 'ehr') AS n_ehr_only,
    count(*) FILTER (known_from = 'state') AS n_state_only,
    n_both / nullif(n_both + n_ehr_only, 0) AS capture_rate,
    n_state_only / (n_both + n_ehr_only + n_state_only) AS added_share
FROM patient_vital_status
WHERE death_date IS NOT NULL
GROUP BY death_year
