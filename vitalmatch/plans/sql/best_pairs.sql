-- Each patient's highest-scoring candidates.
-- uses: candidates
SELECT * FROM candidates QUALIFY rank() OVER (PARTITION BY mrn ORDER BY wms DESC) = 1
