-- Product-limit survival after the last contact of each type, by source of the death date.
-- uses: patient_rows patient_vital_status
WITH cases AS (
    SELECT mrn, enc_type, max(contacted_on) AS start
    FROM patient_rows
    GROUP BY ALL
    HAVING start BETWEEN DATE '2010-01-01' AND DATE '2024-06-30'
),
deaths AS (
    SELECT mrn, 'ehr' AS death_source, ehr_death_date AS died FROM patient_vital_status
    UNION ALL
    SELECT mrn, 'linked', death_date FROM patient_vital_status
),
per_day AS (
    SELECT
        death_source,
        enc_type,
        (if(died <= DATE '2024-06-30', died, DATE '2024-06-30') - start)::INT AS days_after,
        count(*) FILTER (died <= DATE '2024-06-30') AS n_deaths,
        count(*) AS n_leaving
    FROM cases JOIN deaths USING (mrn)
    WHERE died IS NULL OR died >= start
    GROUP BY ALL
),
at_risk AS (
    SELECT
        * EXCLUDE (n_leaving),
        (sum(n_leaving) OVER (PARTITION BY death_source, enc_type ORDER BY days_after DESC))::BIGINT
        AS n_at_risk
    FROM per_day
)
SELECT
    *,
    product(1 - n_deaths / n_at_risk) OVER (PARTITION BY death_source, enc_type ORDER BY days_after)
    AS survival
FROM at_risk
WHERE n_deaths > 0
