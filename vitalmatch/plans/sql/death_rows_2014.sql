-- Every row of the middle death layout in the common one.
SELECT
    filename,
    'Y' AS state_final,
    dod_yr || '-' || dod_mo || '-' || dod_dy AS death_date,
    sex,
    dob_yr || '-' || dob_mo || '-' || dob_dy AS dob,
    string_split(gname, ' ')[1] AS fname,
    left(mname, 1) AS mname,
    string_split(lname, ' ')[1] AS lname,
    nullif(ssn, '000000000') AS ssn,
    addrnum AS house_number,
    string_split(addrname, ' ')[1] AS street,
    zipcode,
    acmecod AS underlying_cause_of_death,
    COLUMNS('^cod[0-9]+$')
FROM death_2014
