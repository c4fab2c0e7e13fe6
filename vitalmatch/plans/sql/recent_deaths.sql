-- The death files of the newest layout as first delivered.
SELECT * FROM death_2020
