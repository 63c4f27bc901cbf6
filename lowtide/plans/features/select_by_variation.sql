-- uses: archive_values
SELECT
    feature_name,
    avg(value) AS mean_value,
    stddev_samp(value) AS std_value,
    std_value / nullif(mean_value, 0) AS variation,
    coalesce(variation > 0.8, false) AS kept
FROM archive_values
GROUP BY feature_name
