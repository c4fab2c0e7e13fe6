-- Combinations of features that carry both labels.
-- uses: training_set
SELECT
    COLUMNS('_(dist|score)$'),
    count(*) FILTER (likely_match = 1) AS n_match,
    count(*) FILTER (likely_match = 0) AS n_nonmatch
FROM training_set
GROUP BY ALL
HAVING count(DISTINCT likely_match) = 2
