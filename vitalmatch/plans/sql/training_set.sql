-- The usable labelled rows as numbers.
-- uses: label_cells
SELECT *
FROM (
    SELECT batch, row_id, try_cast(COLUMNS(* EXCLUDE (batch, row_id)) AS INT)
    FROM label_cells
    WHERE coalesce(COLUMNS(* EXCLUDE (batch, row_id)), '0') SIMILAR TO '-?[0-9]{1,9}(\.0)?'
)
WHERE wms IS NOT NULL AND likely_match IN (0, 1)
