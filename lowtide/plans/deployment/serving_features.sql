-- uses: grid_features
SELECT *
FROM grid_features
WHERE window_rows = 10 AND rolling_statistic IN ('mean', 'std') AND aggregation IN ('max', 'skew')
