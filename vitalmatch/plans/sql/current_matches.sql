-- The matches of a fresh run on the updated patients and all death deliveries.
-- uses: raw_patients=updated_patients recent_deaths=recent_and_new_deaths score_only_matches
SELECT * FROM score_only_matches
