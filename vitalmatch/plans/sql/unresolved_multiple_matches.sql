-- Patients with several matches.
-- uses: matches
SELECT
    mrn,
    count(*) AS n_matches,
    max(wms) AS wms,
    count(DISTINCT about.decedent) AS n_decedents,
    count(DISTINCT about.died_on) AS n_death_dates,
    (max(about.died_on) - min(about.died_on))::INT AS day_span,
    count(DISTINCT nullif(underlying_cause_of_death, '')) AS n_causes
FROM matches
GROUP BY mrn
HAVING n_matches > 1
