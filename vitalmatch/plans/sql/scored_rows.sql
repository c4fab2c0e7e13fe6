-- The joined rows with their distances, points and score, and the rules that hold.
-- uses: joined_rows alphabet
SELECT
    *,
    if(ehr_lname IS NULL, 0, coalesce([10, 7, 7, 7, 3, 3, 3][lname_dist + 1], -5)) AS lname_score,
    if(ehr_fname IS NULL, 0, coalesce([10, 7, 7, 7, 3, 3, 3][fname_dist + 1], -5)) AS fname_score,
    CASE ehr_mname = mname WHEN true THEN 5 WHEN false THEN -5 ELSE 0 END AS mname_score,
    if(ehr_dob = born_on, 15, if(dob_dist IS NULL, 0, coalesce([9, 9, 3, 3][dob_dist], -5)))
        AS dob_score,
    if(ssn_dist IS NULL, 0, coalesce([25, 10, 5][ssn_dist + 1], -5)) AS ssn_score,
    if(zip_dist = 0, 5, 0) AS zip_score,
    if(house_dist = 0, 10, 0) AS house_score,
    list_sum(
        [lname_score, fname_score, mname_score, dob_score, ssn_score, zip_score, house_score]
    )::INT AS wms,
    (ssn_dist = 0 AND NOT starts_with(ehr_lname, 'INITIAL') AND fname_dist > 2) IS TRUE
        AS ssn_exact,
    ehr_sex = sex AND ehr_ssn[6:14] = ssn[6:14] AS same_block,
    (same_block AND left(ehr_lname, 4) <> left(lname, 4)) IS TRUE AS last4_diff_lname,
    (same_block AND left(ehr_lname, 4) = left(lname, 4)) IS TRUE AS last4_same_lname
FROM (
    SELECT
        joined_rows.*,
        levenshtein(translate(ehr_lname, wide, narrow), translate(lname, wide, narrow))::INT
            AS lname_dist,
        levenshtein(translate(ehr_fname, wide, narrow), translate(fname, wide, narrow))::INT
            AS fname_dist,
        levenshtein(translate(ehr_dob::VARCHAR, wide, narrow), translate(dob, wide, narrow))::INT
            AS dob_dist,
        levenshtein(translate(ehr_ssn, wide, narrow), translate(ssn, wide, narrow))::INT
            AS ssn_dist,
        levenshtein(translate(ehr_zip, wide, narrow), translate(zipcode, wide, narrow))::INT
            AS zip_dist,
        levenshtein(
            translate(ehr_house_number, wide, narrow), translate(house_number, wide, narrow)
        )::INT AS house_dist
    FROM joined_rows, alphabet
)
