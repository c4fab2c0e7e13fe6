-- The death files of the newest layout together with the later deliveries.
SELECT * FROM death_2020
UNION ALL
SELECT * FROM death_update
