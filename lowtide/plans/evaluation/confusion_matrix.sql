-- uses: optimal_cutoff
SELECT
    run_id,
    cutoff,
    count(*) FILTER (score > cutoff AND target) AS tp,
    count(*) FILTER (score > cutoff AND NOT target) AS fp,
    count(*) FILTER (NOT target) - fp AS tn,
    count(*) FILTER (target) - tp AS fn
FROM usable_scores
LEFT JOIN optimal_cutoff USING (run_id)
WHERE fold = 'test'
GROUP BY run_id, cutoff
