-- Five consecutive runs of each label's rows.
-- uses: training_set
SELECT
    batch, row_id, likely_match,
    ntile(5) OVER (PARTITION BY likely_match ORDER BY batch, row_id)::INT AS fold
FROM training_set
