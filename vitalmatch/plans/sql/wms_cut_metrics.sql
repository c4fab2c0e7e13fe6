-- Every occurring score judged as the cut.
-- uses: training_set
SELECT
    cut,
    count(*) FILTER (wms >= cut AND likely_match = 1) AS tp,
    count(*) FILTER (wms >= cut AND likely_match = 0) AS fp,
    count(*) FILTER (wms < cut AND likely_match = 1) AS fn,
    count(*) FILTER (wms < cut AND likely_match = 0) AS tn,
    tp / (tp + fp) AS match_precision,
    tp / nullif(tp + fn, 0) AS match_recall
FROM (SELECT DISTINCT wms AS cut FROM training_set), training_set
GROUP BY cut
