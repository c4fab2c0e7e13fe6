-- Every cleaned death row with its dates read and its decedent as one value.
-- uses: death_rows
SELECT
    * EXCLUDE (days),
    days[1] AS born_on,
    days[2] AS died_on,
    to_json([ssn, lname, fname, dob])::VARCHAR AS decedent
FROM (
    SELECT
        *,
        list_transform(
            list_transform([dob, death_date], lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')),
            lambda t: try_cast(CASE
                WHEN t LIKE '0000%' THEN NULL
                WHEN t SIMILAR TO '\d{4}' THEN t || '-1-1'
                WHEN t SIMILAR TO '\d{4}-\d\d?' THEN t || '-1'
                ELSE regexp_extract(t, '^(\d{4}-\d\d?-\d\d?)([ T]|$)', 1)
            END AS DATE)
        ) AS days
    FROM death_rows
)
