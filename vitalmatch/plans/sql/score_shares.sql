-- The exact share of blocked pairs that reaches each cut.
-- uses: blocked_pairs
SELECT cut::INT AS cut, (SELECT avg((wms >= cut)::INT) FROM blocked_pairs) AS share
FROM range(-25, 81) AS cuts(cut)
