-- Both label files, their cells trimmed and the blank ones null.
SELECT batch, row_id, nullif(trim(COLUMNS(* EXCLUDE (batch, row_id)), ' '), '')
FROM (SELECT 1 AS batch, * FROM train_data_1 UNION ALL SELECT 2, * FROM train_data_2)
