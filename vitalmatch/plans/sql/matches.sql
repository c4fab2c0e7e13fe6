-- The best pairs that the cause rule keeps.
-- uses: best_pairs
SELECT *
FROM best_pairs
WINDOW tied AS (PARTITION BY mrn)
QUALIFY sum(length(underlying_cause_of_death)) OVER tied > 5
    OR sum(length(underlying_cause_of_death)) OVER tied = length(underlying_cause_of_death)
