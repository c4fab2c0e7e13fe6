-- The distinct cleaned deaths with their dates read and their decedent.
-- uses: dated_death_rows
SELECT DISTINCT * EXCLUDE (source_table) FROM dated_death_rows
