-- Blocked pairs per set of agreeing fields, written as bits.
-- uses: blocked_pairs
SELECT
    if(lname_score = 10, 1, 0) + if(fname_score = 10, 2, 0) + if(mname_score = 5, 4, 0)
    + if(dob_score = 15, 8, 0) + if(ssn_score = 25, 16, 0) + if(zip_score = 5, 32, 0)
    + if(house_score = 10, 64, 0) AS pattern,
    count(*) AS n_pairs
FROM blocked_pairs
GROUP BY pattern
