-- uses: archive_values
SELECT
    feature_name,
    count(value) AS n_values,
    CASE WHEN n_values >= 4 THEN if(min(value) = max(value), 0, kurtosis(value - mean)) END
        AS excess_kurtosis,
    coalesce(excess_kurtosis < 3, false) AS kept
FROM (SELECT *, avg(value) OVER (PARTITION BY feature_name) AS mean FROM archive_values)
GROUP BY feature_name
