-- Faulty raw deaths per layout and fault.
-- uses: dated_death_rows
SELECT source_table, fault, n_rows, n_faulty
FROM (
    SELECT
        source_table,
        count(decedent) AS n_rows,
        count(decedent) FILTER (died_on IS NULL) AS death_date,
        count(decedent) FILTER (born_on IS NULL) AS dob,
        count(decedent) FILTER (born_on > died_on) AS date_order,
        count(decedent) FILTER ((d.ssn SIMILAR TO '[0-9]{9}') IS NOT TRUE) AS ssn,
        count(decedent) FILTER ((d.sex IN ('M', 'F')) IS NOT TRUE) AS sex,
        count(decedent) FILTER ((lname <> '' AND fname <> '') IS NOT TRUE) AS name,
        count(decedent) FILTER (regexp_matches(concat(lname, fname), '[a-z]')) AS name_case,
        count(decedent) FILTER ((zipcode SIMILAR TO '[0-9]{5}') IS NOT TRUE) AS zip,
        count(decedent)
            FILTER ((underlying_cause_of_death SIMILAR TO '[A-Z][0-9]{2,3}') IS NOT TRUE) AS cause
    FROM unnest(['death_2010', 'death_2014', 'death_2020']) AS layouts(source_table)
    LEFT JOIN dated_death_rows AS d USING (source_table)
    GROUP BY source_table
)
UNPIVOT (n_faulty FOR fault IN (COLUMNS(* EXCLUDE (source_table, n_rows))))
