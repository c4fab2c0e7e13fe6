-- The distinct scored pairs of namesakes.
-- uses: joined_rows=namesake_rows row_pairs
SELECT DISTINCT * EXCLUDE (about) FROM row_pairs
