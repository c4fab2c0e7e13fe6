-- The registry with the later deliveries, less the provisional rows that have a final one.
-- uses: recent_deaths=recent_and_new_deaths death_registry
SELECT *
FROM death_registry
QUALIFY state_final = max(state_final) OVER (PARTITION BY ssn, lname, fname, dob)
