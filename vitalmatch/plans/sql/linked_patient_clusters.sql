-- Each candidate patient with everything that they can reach through shared decedents.
-- uses: candidates
WITH RECURSIVE
claims AS (SELECT DISTINCT mrn, about.decedent FROM candidates),
reach AS (
    SELECT mrn, mrn AS other FROM claims
    UNION
    SELECT reach.mrn, b.mrn
    FROM reach
    JOIN claims AS a ON a.mrn = reach.other
    JOIN claims AS b USING (decedent)
)
SELECT
    reach.mrn,
    min(other) AS cluster_id,
    count(DISTINCT other) AS n_patients,
    count(DISTINCT decedent) AS n_decedents
FROM reach JOIN claims ON claims.mrn = reach.other
GROUP BY reach.mrn
