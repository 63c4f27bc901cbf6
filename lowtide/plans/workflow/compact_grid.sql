SELECT *
FROM
    unnest(['end_of_day_balance', 'daily_amount_flow', 'n_transactions']) AS c (feature_column),
    unnest([7, 30, 90]) AS w (window_rows),
    unnest(['mean', 'std', 'min', 'max', 'sum']) AS s (rolling_statistic),
    unnest(['mean', 'std', 'min', 'max', 'sum']) AS a (aggregation)
