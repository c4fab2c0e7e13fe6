-- Every row of the oldest death layout in the common one.
SELECT *
FROM (
    SELECT
        filename,
        'Y',
        days[1],
        CASE sex WHEN '1' THEN 'M' WHEN '2' THEN 'F' END,
        days[2],
        string_split(decedents_firstname, ' ')[1],
        left(decedents_middlename, 1),
        string_split(decedents_lastname, ' ')[1],
        nullif(social_security_number, '000000000'),
        if(address[1] SIMILAR TO '[0-9]*', address[1], NULL),
        address[2],
        residence_zip_code,
        manual_underlying_causeofdeathcode,
        COLUMNS('_mention_cause_of_death$')
    FROM (
        SELECT
            *,
            string_split(residence_address, ' ') AS address,
            list_transform([death_date, date_of_birth], lambda t: if(
                t SIMILAR TO '[0-9]{8}' AND t NOT LIKE '%0000',
                try_cast(t[5:8] || '-' || t[1:2] || '-' || t[3:4] AS DATE)::VARCHAR,
                NULL
            )) AS days
        FROM death_2010
    )
) AS common(
    filename, state_final, death_date, sex, dob, fname, mname, lname, ssn, house_number, street,
    zipcode, underlying_cause_of_death,
    cod1, cod2, cod3, cod4, cod5, cod6, cod7, cod8, cod9, cod10, cod11, cod12, cod13, cod14,
    cod15, cod16, cod17, cod18, cod19, cod20
)
