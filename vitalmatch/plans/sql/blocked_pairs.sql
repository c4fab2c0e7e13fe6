-- The distinct pairs that any rule admits, whatever their score.
-- uses: row_pairs
SELECT DISTINCT *
FROM row_pairs
WHERE about.ssn_exact OR about.last4_diff_lname OR about.last4_same_lname
