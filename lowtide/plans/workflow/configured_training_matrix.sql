-- uses: strict_rules, training_core, training_history as feature_history
-- uses: compact_grid as wanted_features, feature_values, strict_rules as rules
SELECT
    account_id,
    format('f_f_{}__rolling_{}_{}_days_{}', feature_column, rolling_statistic, window_rows, aggregation)
        AS feature_name,
    target,
    t0,
    t1,
    value
FROM feature_values
JOIN training_core USING (account_id)
JOIN (
    SELECT account_id, t0, t1 FROM first_incidents
    UNION ALL SELECT account_id, t0, t1 FROM matched_controls
) USING (account_id)
