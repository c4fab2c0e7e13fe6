-- The matches by score alone under points estimated from the labels.
-- uses: candidates=candidates_by_estimated_points score_only_matches
SELECT * FROM score_only_matches
