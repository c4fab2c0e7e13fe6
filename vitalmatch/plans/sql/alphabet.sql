-- DuckDB counts edits in bytes, so each wide character is given an unused one-byte stand-in.
-- uses: clean_patient dated_registry
SELECT
    coalesce(array_to_string(list_filter(used, lambda c: unicode(c) > 127), ''), '') AS wide,
    array_to_string(
        list_filter(list_transform(range(1, 128), lambda i: chr(i::INT)), lambda c: c NOT IN used),
        ''
    ) AS narrow
FROM (
    SELECT list(DISTINCT letter) AS used
    FROM (
        SELECT unnest(string_split(text, '')) AS letter
        FROM (
            SELECT concat(ehr_lname, ehr_fname, ehr_dob, ehr_ssn, ehr_zip, ehr_house_number) AS text
            FROM clean_patient
            UNION ALL
            SELECT concat(lname, fname, dob, ssn, zipcode, house_number) FROM dated_registry
        )
    )
)
