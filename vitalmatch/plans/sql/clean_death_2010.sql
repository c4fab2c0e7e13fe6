-- The distinct cleaned rows of the oldest death layout.
-- uses: death_rows_2010
SELECT DISTINCT * FROM death_rows_2010
