-- The distinct cleaned rows of the newest death layout.
-- uses: death_rows_2020
SELECT DISTINCT * FROM death_rows_2020
