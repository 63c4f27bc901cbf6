SELECT
    ['outflow', 'withdrawal'] AS outflow_types,
    20 AS min_transactions,
    120 AS min_seniority_days,
    15000 AS balance_floor,
    30 AS duration_rows,
    180 AS history_days
