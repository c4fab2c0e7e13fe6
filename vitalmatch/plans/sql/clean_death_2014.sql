-- The distinct cleaned rows of the middle death layout.
-- uses: death_rows_2014
SELECT DISTINCT * FROM death_rows_2014
