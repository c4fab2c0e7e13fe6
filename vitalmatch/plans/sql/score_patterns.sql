-- Candidates per combination of field scores.
-- uses: marked_candidates
SELECT
    COLUMNS('_score$'),
    wms,
    count(*) AS n_pairs,
    count(DISTINCT mrn) AS n_patients,
    count(*) FILTER (is_match) AS n_matches
FROM marked_candidates
GROUP BY ALL
