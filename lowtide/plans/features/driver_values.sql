-- uses: latest_drivers as wanted_features, feature_values
SELECT
    account_id,
    driver,
    driver_no,
    coalesce(
        max(value) FILTER (part_role = 'basic'),
        max(if(abs(value) < 1e-9, 0, value)) FILTER (part_role = 'numerator')
            / (max(if(abs(value) < 1e-9, 0, value)) FILTER (part_role = 'denominator') + 2 ** -52)
    ) AS value
FROM feature_values
JOIN latest_drivers USING (feature_column, window_rows, rolling_statistic, aggregation)
GROUP BY ALL
