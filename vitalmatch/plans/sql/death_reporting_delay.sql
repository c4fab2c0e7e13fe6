-- Decedents by month of death and months until their first provisional file.
-- uses: recent_deaths=recent_and_new_deaths dated_death_rows
WITH reports AS (
    SELECT decedent, died_on, try_strptime(substr(filename, 6, 6), '%Y%m')::DATE AS file_month
    FROM dated_death_rows
    WHERE source_table = 'death_2020' AND died_on IS NOT NULL
        AND regexp_matches(filename, '^(PROV|prov)_[0-9]{4}(0[1-9]|1[0-2])')
),
decedents AS (
    SELECT
        date_trunc('month', min(died_on))::DATE AS death_month,
        date_diff('month', death_month, min(file_month))::INT AS delay_months
    FROM reports
    GROUP BY decedent
)
SELECT
    *,
    (sum(n_decedents) OVER (PARTITION BY death_month ORDER BY delay_months))::BIGINT AS n_known,
    n_known / sum(n_decedents) OVER (PARTITION BY death_month) AS known_share
FROM (
    SELECT death_month, delay_months, count(*) AS n_decedents
    FROM decedents
    WHERE death_month >= (SELECT min(file_month) FROM reports)
    GROUP BY ALL
)
