-- The patients whose matches differ once all updates are in.
-- uses: score_only_matches
-- apart: current_matches
WITH runs AS (
    SELECT
        run,
        mrn,
        count(*) AS n_rows,
        max(wms) AS wms,
        list_sort(list(to_json(struct_pack(*COLUMNS(* EXCLUDE (run))))::VARCHAR)) AS pairs,
        list_sort(list(DISTINCT to_json([ssn, lname, fname, dob])::VARCHAR)) AS decedents
    FROM (
        SELECT 'old' AS run, * FROM score_only_matches
        UNION ALL
        SELECT 'new', * FROM current_matches
    )
    GROUP BY run, mrn
)
SELECT
    mrn,
    CASE
        WHEN earlier.pairs IS NULL THEN 'added'
        WHEN later.pairs IS NULL THEN 'removed'
        WHEN earlier.decedents <> later.decedents THEN 'relinked'
        ELSE 'revised'
    END AS change_kind,
    coalesce(earlier.n_rows, 0) AS n_old,
    coalesce(later.n_rows, 0) AS n_new,
    earlier.wms AS old_wms,
    later.wms AS new_wms
FROM (SELECT * FROM runs WHERE run = 'old') AS earlier
FULL JOIN (SELECT * FROM runs WHERE run = 'new') AS later USING (mrn)
WHERE earlier.pairs IS DISTINCT FROM later.pairs
