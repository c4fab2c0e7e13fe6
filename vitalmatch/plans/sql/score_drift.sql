-- Points per field among training rows at the cut and among candidates.
-- uses: training_set candidates
SELECT
    *,
    n_train / nullif(sum(n_train) OVER field, 0) AS train_share,
    n_live / nullif(sum(n_live) OVER field, 0) AS live_share
FROM (
    SELECT
        replace(score, '_score', '') AS field_name,
        points,
        count(*) FILTER (NOT is_live) AS n_train,
        count(*) FILTER (is_live) AS n_live
    FROM (
        SELECT false AS is_live, COLUMNS('_score$') FROM training_set WHERE wms >= 30
        UNION ALL
        SELECT true, COLUMNS('_score$') FROM candidates
    )
    UNPIVOT (points FOR score IN (COLUMNS('_score$')))
    GROUP BY ALL
)
WINDOW field AS (PARTITION BY field_name)
