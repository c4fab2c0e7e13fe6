-- The candidates, each marked as a match or not.
-- uses: matches
SELECT *, true AS is_match FROM matches
UNION ALL
SELECT *, false FROM (SELECT * FROM candidates EXCEPT SELECT * FROM matches)
