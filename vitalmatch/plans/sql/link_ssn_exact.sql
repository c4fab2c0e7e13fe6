-- Every combination of rows at the cut under the rule ssn_exact, repeats included.
-- uses: row_pairs
SELECT * EXCLUDE (about) FROM row_pairs WHERE about.ssn_exact AND wms >= 30
