-- The blocked pairs that reach the cut.
-- uses: blocked_pairs
SELECT * FROM blocked_pairs WHERE wms >= 30
