SELECT *, unnest(['mean', 'min', 'max', 'sum', 'std', 'median', 'skew']) AS aggregation
FROM (
    SELECT
        *,
        unnest(['mean', 'min', 'max', 'sum', 'std', 'median', 'skew', 'kurt']) AS rolling_statistic
    FROM (
        SELECT
            unnest(['daily_amount_inflow', 'daily_amount_outflow', 'end_of_day_balance'])
                AS feature_column,
            window_rows
        FROM generate_series(10, 80, 10) AS lengths (window_rows)
    )
)
