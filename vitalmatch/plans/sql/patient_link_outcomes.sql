-- Where each patient ends up.
-- uses: matches
SELECT
    mrn,
    CASE
        WHEN mrn IN (SELECT mrn FROM matches) THEN 'matched'
        WHEN mrn IN (SELECT mrn FROM candidates) THEN 'cause_rule'
        WHEN best_wms IS NOT NULL THEN 'below_cut'
        WHEN n_ssns > 0 THEN 'no_pair'
        ELSE 'no_ssn'
    END AS outcome,
    best_wms
FROM (SELECT mrn, count(ehr_ssn) AS n_ssns FROM clean_patient GROUP BY mrn)
LEFT JOIN (SELECT mrn, max(wms) AS best_wms FROM blocked_pairs GROUP BY mrn) USING (mrn)
