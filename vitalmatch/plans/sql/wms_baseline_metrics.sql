-- The score's metrics over the folds, with AUROC in its rank-sum form.
-- uses: stratified_folds
WITH ranked AS (
    SELECT
        fold,
        likely_match,
        (wms >= 30)::INT AS predicted,
        rank() OVER (PARTITION BY fold ORDER BY wms)
        + (count(*) OVER (PARTITION BY fold, wms) - 1) / 2 AS mean_rank
    FROM training_set JOIN stratified_folds USING (batch, row_id, likely_match)
),
per_fold AS (
    SELECT
        avg((predicted = likely_match)::INT) AS accuracy,
        coalesce(avg(likely_match) FILTER (predicted = 1), 0) AS "precision",
        coalesce(avg(predicted) FILTER (likely_match = 1), 0) AS recall,
        (avg(mean_rank) FILTER (likely_match = 1) - (sum(likely_match) + 1) / 2)
        / nullif(sum(1 - likely_match), 0) AS auroc
    FROM ranked
    GROUP BY fold
)
SELECT metric, avg(figure) AS fold_mean, stddev_pop(figure) AS fold_sd
FROM per_fold UNPIVOT INCLUDE NULLS (figure FOR metric IN (COLUMNS(*)))
GROUP BY metric
