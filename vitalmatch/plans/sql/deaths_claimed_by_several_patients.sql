-- The claims on decedents who are matched to several patients.
-- uses: matches
SELECT
    *,
    count(*) OVER decedent AS n_patients,
    wms = max(wms) OVER decedent AS is_top
FROM (SELECT DISTINCT ssn, lname, fname, dob, mrn, wms FROM matches)
WINDOW decedent AS (PARTITION BY ssn, lname, fname, dob)
QUALIFY n_patients > 1
