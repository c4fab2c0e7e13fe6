-- The patients and matches at or above each cut.
-- uses: matches
SELECT cut::INT AS cut, count(DISTINCT mrn) AS n_patients, count(mrn) AS n_matches
FROM range(30, 81) AS cuts(cut)
LEFT JOIN matches ON wms >= cut
GROUP BY cut
