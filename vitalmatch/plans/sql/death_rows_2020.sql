-- Every row of the newest death layout in the common one.
-- uses: recent_deaths
SELECT
    filename,
    if(starts_with(filename, 'FINAL'), 'Y', 'N') AS state_final,
    dod_yr || '-' || dod_mo || '-' || dod_dy AS death_date,
    sex,
    dob_yr || '-' || dob_mo || '-' || dob_dy AS dob,
    string_split(gname, ' ')[1] AS fname,
    left(mname, 1) AS mname,
    string_split(lname, ' ')[1] AS lname,
    nullif(ssn, '000000000') AS ssn,
    stnum_d AS house_number,
    string_split(stname_r, ' ')[1] AS street,
    left(zip9_d, 5) AS zipcode,
    acme_uc AS underlying_cause_of_death,
    codes[1] AS cod1, codes[2] AS cod2, codes[3] AS cod3, codes[4] AS cod4, codes[5] AS cod5,
    codes[6] AS cod6, codes[7] AS cod7, codes[8] AS cod8, codes[9] AS cod9, codes[10] AS cod10,
    codes[11] AS cod11, codes[12] AS cod12, codes[13] AS cod13, codes[14] AS cod14,
    codes[15] AS cod15, codes[16] AS cod16, codes[17] AS cod17, codes[18] AS cod18,
    codes[19] AS cod19, codes[20] AS cod20
FROM (SELECT *, string_split(rac, ' ') AS codes FROM recent_deaths)
