-- The exact ages in days whose quartiles are estimated, per year and state of linkage.
-- uses: dated_registry matches
SELECT
    year(died_on)::INT AS death_year,
    is_linked,
    list(died_on - born_on ORDER BY died_on - born_on) AS ages
FROM (
    SELECT
        decedent IN (SELECT about.decedent FROM matches) AS is_linked,
        min(born_on) AS born_on,
        min(died_on) AS died_on
    FROM dated_registry
    GROUP BY decedent
)
WHERE died_on >= born_on
GROUP BY death_year, is_linked
