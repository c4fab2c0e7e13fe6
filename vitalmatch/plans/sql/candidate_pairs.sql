-- The candidates as they are stored.
-- uses: candidates
SELECT * EXCLUDE (about) FROM candidates
