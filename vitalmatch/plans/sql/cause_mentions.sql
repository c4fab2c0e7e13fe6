-- One row per matched patient and cause code.
-- uses: matches
SELECT
    mrn,
    upper(trim(written, ' ')) AS code,
    bool_or(place = 'underlying_cause_of_death') AS is_underlying,
    min(try_cast(place[4:] AS INT)) AS first_position
FROM (SELECT mrn, underlying_cause_of_death, COLUMNS('^cod[0-9]+$') FROM matches)
UNPIVOT (written FOR place IN (COLUMNS(* EXCLUDE (mrn))))
WHERE trim(written, ' ') <> ''
GROUP BY mrn, code
