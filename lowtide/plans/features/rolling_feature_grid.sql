-- uses: training_history as feature_history, grid_features as wanted_features, feature_values
SELECT
    account_id,
    format('f_f_{}__rolling_{}_{}_days_{}', feature_column, rolling_statistic, window_rows, aggregation)
        AS feature_name,
    value
FROM feature_values
