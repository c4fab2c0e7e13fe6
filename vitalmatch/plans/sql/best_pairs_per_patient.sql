-- The best pairs with how many tie and their lead over the next score.
-- uses: best_pairs
SELECT
    * EXCLUDE (about),
    count(*) OVER (PARTITION BY mrn) AS n_tied,
    wms - (SELECT max(c.wms) FROM candidates AS c WHERE c.mrn = b.mrn AND c.wms < b.wms) AS margin
FROM best_pairs AS b
