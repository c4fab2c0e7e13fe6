-- The distinct cleaned deaths of all layouts.
-- uses: death_rows
SELECT DISTINCT * EXCLUDE (source_table) FROM death_rows
