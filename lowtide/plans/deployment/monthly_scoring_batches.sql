-- uses: years_to_month_ends as feature_history, serving_features as wanted_features, feature_values
SELECT account_id, month_end, closing_balance, in_distress, features, distress_next_month
FROM month_end_states
JOIN (
    SELECT
        state.id AS account_id,
        state.month_end,
        list(coalesce(value, -1) ORDER BY feature_column, rolling_statistic, aggregation) AS features
    FROM (SELECT * RENAME (account_id AS state) FROM feature_values)
    GROUP BY ALL
) USING (account_id, month_end)
