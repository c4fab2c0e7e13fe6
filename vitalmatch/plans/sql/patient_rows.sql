-- Every raw patient row with its cleaned values and its dates read.
-- uses: raw_patients
SELECT
    * EXCLUDE (sex, death_date, days, digits, address),
    upper(string_split(last_name, ' ')[1]) AS ehr_lname,
    upper(string_split(first_name, ' ')[1]) AS ehr_fname,
    left(middle_name, 1) AS ehr_mname,
    CASE sex WHEN 1 THEN 'F' WHEN 2 THEN 'M' ELSE '' END AS ehr_sex,
    days[1] AS ehr_dob,
    if(address[1] SIMILAR TO '[0-9]*', address[1], NULL) AS ehr_house_number,
    upper(address[2]) AS ehr_street,
    left(zip, 5) AS ehr_zip,
    -- The numbers that registration desks enter for an unknown SSN.
    if(
        digits IN (
            '000000000', '000000001', '000009999', '099999999', '111111111', '123456789',
            '222222222', '333333333', '444444444', '444556666', '555555555', '666666666',
            '777777777', '888888888', '999990099', '999990999', '999991111', '999999990',
            '999999991', '999999998', '999999999'
        ),
        NULL,
        digits
    ) AS ehr_ssn,
    death_date AS ehr_death_date,
    days[2] AS ehr_died_on,
    days[3] AS contacted_on
FROM (
    SELECT
        *,
        replace(ssn, '-', '') AS digits,
        string_split(add_line_1, ' ') AS address,
        [birth_date, death_date, max_contact_dt] AS date_texts,
        list_transform(
            list_transform(date_texts, lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')),
            lambda t: try_cast(CASE
                WHEN t LIKE '0000%' THEN NULL
                WHEN t SIMILAR TO '\d{4}' THEN t || '-1-1'
                WHEN t SIMILAR TO '\d{4}-\d\d?' THEN t || '-1'
                ELSE regexp_extract(t, '^(\d{4}-\d\d?-\d\d?)([ T]|$)', 1)
            END AS DATE)
        ) AS days
    FROM raw_patients
)
