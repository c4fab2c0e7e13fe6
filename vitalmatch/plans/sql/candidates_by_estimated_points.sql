-- The blocked pairs that gather three bits of evidence, with that evidence as their points.
-- uses: blocked_pairs field_weights_from_labels
WITH estimated AS (
    SELECT map(list(field_name || points), list(round(weight)::INT)) AS bits
    FROM field_weights_from_labels
),
rescored AS (
    SELECT * EXCLUDE (bits) REPLACE (
        coalesce(bits['lname' || lname_score], 0) AS lname_score,
        coalesce(bits['fname' || fname_score], 0) AS fname_score,
        coalesce(bits['mname' || mname_score], 0) AS mname_score,
        coalesce(bits['dob' || dob_score], 0) AS dob_score,
        coalesce(bits['ssn' || ssn_score], 0) AS ssn_score,
        coalesce(bits['zip' || zip_score], 0) AS zip_score,
        coalesce(bits['house' || house_score], 0) AS house_score
    )
    FROM blocked_pairs, estimated
)
SELECT *
FROM (
    SELECT * REPLACE (
        lname_score + fname_score + mname_score + dob_score + ssn_score + zip_score + house_score
        AS wms
    )
    FROM rescored
)
WHERE wms >= 3
