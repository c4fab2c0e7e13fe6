-- The best pairs of patients without a match.
-- uses: matches
SELECT
    * EXCLUDE (about),
    if(count(underlying_cause_of_death) OVER (PARTITION BY mrn) = 0, 'null_cause', 'short_causes')
        AS reason
FROM best_pairs
WHERE mrn NOT IN (SELECT mrn FROM matches)
