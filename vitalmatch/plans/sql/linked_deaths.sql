-- Per matched patient, their matches, score and earliest death date.
-- uses: matches
SELECT mrn, count(*) AS n_matches, max(wms) AS wms, min(about.died_on) AS state_death_date
FROM matches
GROUP BY mrn
