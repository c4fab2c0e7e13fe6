-- Every combination of rows at the cut under the rule last4_diff_lname, repeats included.
-- uses: row_pairs
SELECT * EXCLUDE (about) FROM row_pairs WHERE about.last4_diff_lname AND wms >= 30
