-- Pairs with the same SSN that reach the cut and are no candidates.
-- uses: pair_scores candidate_pairs
SELECT *, if(sex IS DISTINCT FROM ehr_sex, 'sex', 'last_name') AS reason
FROM (SELECT * FROM pair_scores WHERE wms >= 30 EXCEPT SELECT * FROM candidate_pairs)
