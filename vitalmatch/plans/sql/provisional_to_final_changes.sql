-- Per field, how the provisional and the final values of a decedent compare.
-- uses: recent_deaths=recent_and_new_deaths death_rows_2020
SELECT
    field_name,
    count(early) AS n_decedents,
    count(*) FILTER (early = late) AS n_same,
    count(*) FILTER (len(early) = 0 AND len(late) > 0) AS n_filled,
    n_decedents - n_same - n_filled AS n_changed
FROM unnest([
    'death_date', 'sex', 'mname', 'house_number', 'street', 'zipcode', 'underlying_cause_of_death'
]) AS fields(field_name)
LEFT JOIN (
    SELECT
        field_name,
        list_sort(list_distinct(list(nullif(text, '')) FILTER (state_final = 'N'))) AS early,
        list_sort(list_distinct(list(nullif(text, '')) FILTER (state_final = 'Y'))) AS late
    FROM death_rows_2020
    UNPIVOT INCLUDE NULLS (text FOR field_name IN (
        death_date, sex, mname, house_number, street, zipcode, underlying_cause_of_death
    ))
    GROUP BY ssn, lname, fname, dob, field_name
    HAVING count(DISTINCT state_final) = 2
) USING (field_name)
GROUP BY field_name
