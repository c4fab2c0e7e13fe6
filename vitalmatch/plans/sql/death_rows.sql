-- Every death row in the common layout, with the table that it came from.
-- uses: death_rows_2010 death_rows_2014 death_rows_2020
SELECT *, 'death_2010' AS source_table FROM death_rows_2010
UNION ALL
SELECT *, 'death_2014' FROM death_rows_2014
UNION ALL
SELECT *, 'death_2020' FROM death_rows_2020
