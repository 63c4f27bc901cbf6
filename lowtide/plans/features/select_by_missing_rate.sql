-- uses: archive_values
SELECT
    feature_name,
    count(*) - count(value) AS n_missing,
    n_missing / count(*) AS missing_rate,
    missing_rate < 0.1 AS kept
FROM archive_values
GROUP BY feature_name
