-- Per column of the label files, its kinds of cells and the range of its numbers.
-- uses: label_cells
SELECT
    column_name,
    count(number) AS n_numbers,
    count(batch) - count(cell) AS n_missing,
    count(cell) - count(number) AS n_bad,
    min(number) AS min_value,
    max(number) AS max_value
FROM (SELECT column_name FROM (DESCRIBE train_data_1) WHERE column_name <> 'row_id')
LEFT JOIN (
    SELECT *, if(cell SIMILAR TO '-?[0-9]{1,9}(\.0)?', try_cast(cell AS INT), NULL) AS number
    FROM label_cells
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (batch, row_id))))
) USING (column_name)
GROUP BY column_name
