-- Pairs per rule and score, without a cut.
-- uses: blocked_pairs
SELECT
    rule_name,
    wms,
    count(*) AS n_pairs,
    (sum(count(*)) OVER (PARTITION BY rule_name ORDER BY wms DESC))::BIGINT AS n_at_least
FROM (SELECT wms, unnest(about) FROM blocked_pairs)
UNPIVOT (holds FOR rule_name IN (ssn_exact, last4_diff_lname, last4_same_lname))
WHERE holds
GROUP BY rule_name, wms
