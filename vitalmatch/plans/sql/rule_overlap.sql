-- Candidates per combination of rules.
-- uses: marked_candidates
SELECT
    about.ssn_exact,
    about.last4_diff_lname,
    about.last4_same_lname,
    count(*) AS n_pairs,
    count(DISTINCT mrn) AS n_patients,
    count(*) FILTER (is_match) AS n_matches
FROM marked_candidates
GROUP BY ALL
