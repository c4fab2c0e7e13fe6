-- Evidence per field and points according to the labels.
-- uses: training_set
SELECT
    *,
    (n_match + 1) / (sum(n_match) OVER field + count(*) OVER field) AS m,
    (n_nonmatch + 1) / (sum(n_nonmatch) OVER field + count(*) OVER field) AS u,
    log2(m / u) AS weight
FROM (
    SELECT
        replace(score, '_score', '') AS field_name,
        points,
        count(*) FILTER (likely_match = 1) AS n_match,
        count(*) FILTER (likely_match = 0) AS n_nonmatch
    FROM training_set UNPIVOT (points FOR score IN (COLUMNS('_score$')))
    GROUP BY ALL
)
WINDOW field AS (PARTITION BY field_name)
