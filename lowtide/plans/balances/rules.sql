-- The default limits. A definition may put others in their place.
SELECT
    ['outflow'] AS outflow_types,
    50 AS min_transactions,
    30 AS min_seniority_days,
    20000 AS balance_floor,
    20 AS duration_rows,
    365 AS history_days
