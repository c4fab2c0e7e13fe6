-- The weight that makes both labels count equally.
-- uses: training_set
SELECT
    batch, row_id, likely_match,
    count(*) OVER ()
    / (count(DISTINCT likely_match) OVER () * count(*) OVER (PARTITION BY likely_match)) AS weight
FROM training_set
