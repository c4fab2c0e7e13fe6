-- Per score, the gaps between recorded and linked death dates.
-- uses: patient_vital_status
SELECT
    wms,
    count(*) AS n_patients,
    count(*) FILTER (gap = 0) AS n_same_day,
    count(*) FILTER (gap <= 30) AS n_within_30_days,
    median(gap)::DOUBLE AS median_gap
FROM (SELECT mrn, abs(ehr_death_date - state_death_date) AS gap FROM patient_vital_status)
JOIN linked_deaths USING (mrn)
WHERE gap IS NOT NULL
GROUP BY wms
