-- The matches by score alone when shared SSNs count as placeholders.
-- uses: candidates=candidates_without_shared_ssns score_only_matches
SELECT * FROM score_only_matches
