-- The matches by score alone, as they are stored.
-- uses: matches
SELECT * EXCLUDE (about) FROM matches
