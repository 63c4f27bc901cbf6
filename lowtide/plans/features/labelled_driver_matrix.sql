-- uses: training_core, training_history as feature_history, driver_values
SELECT account_id, coalesce(features, []) AS features, target
FROM training_core
LEFT JOIN (
    SELECT account_id, list(coalesce(value, -1) ORDER BY driver_no) AS features
    FROM driver_values
    GROUP BY account_id
) USING (account_id)
