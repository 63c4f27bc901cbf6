-- uses: feature_correlations
SELECT
    feature_name,
    max(abs(correlation)) AS max_abs_correlation,
    (count(*) FILTER (abs(correlation) > 0.7))::INTEGER AS n_conflicts,
    n_conflicts = 0 AS kept
FROM (SELECT DISTINCT feature_name FROM archive_values)
LEFT JOIN feature_correlations ON feature_name = feature_b
GROUP BY feature_name
