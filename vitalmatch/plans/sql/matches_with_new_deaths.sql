-- The matches of a fresh run that includes the later death deliveries.
-- uses: recent_deaths=recent_and_new_deaths score_only_matches
SELECT * FROM score_only_matches
