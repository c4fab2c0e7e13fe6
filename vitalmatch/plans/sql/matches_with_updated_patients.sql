-- The matches of a fresh run on the updated patients.
-- uses: raw_patients=updated_patients score_only_matches
SELECT * FROM score_only_matches
