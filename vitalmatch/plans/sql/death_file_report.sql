-- One line per delivered death file.
-- uses: dated_death_rows
SELECT
    source_table,
    filename,
    sum(n_copies)::BIGINT AS n_rows,
    count(*) AS n_clean,
    count(DISTINCT decedent) AS n_decedents,
    count(DISTINCT decedent) FILTER (n_files > 1) AS n_elsewhere,
    min(died_on) AS first_death,
    max(died_on) AS last_death
FROM (SELECT *, count(*) AS n_copies FROM dated_death_rows GROUP BY ALL)
JOIN (
    SELECT decedent, count(*) AS n_files
    FROM (SELECT DISTINCT decedent, source_table, filename FROM dated_death_rows)
    GROUP BY decedent
) USING (decedent)
GROUP BY source_table, filename
