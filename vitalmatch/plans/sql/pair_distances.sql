-- The distinct pairs with the same SSN, without their scores.
-- uses: pair_scores
SELECT COLUMNS(lambda name: NOT ends_with(name, '_score') AND name <> 'wms') FROM pair_scores
