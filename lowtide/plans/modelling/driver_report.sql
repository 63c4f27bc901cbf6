-- uses: parse_driver_names
SELECT run_id, feature_column, rolling_statistic, count(*) AS n_uses
FROM parse_driver_names
WHERE part_role <> 'invalid'
GROUP BY ALL
