-- Each year's ten most frequent groups of underlying causes.
-- uses: matches
SELECT
    death_year,
    row_number() OVER (PARTITION BY death_year ORDER BY n_patients DESC, cause_group)::INT
        AS cause_rank,
    cause_group,
    n_patients
FROM (
    SELECT
        year(about.died_on)::INT AS death_year,
        upper(left(trim(underlying_cause_of_death, ' '), 3)) AS cause_group,
        count(DISTINCT mrn) AS n_patients
    FROM matches
    GROUP BY ALL
)
WHERE death_year IS NOT NULL AND cause_group <> ''
QUALIFY cause_rank <= 10
