-- uses: fair_window
SELECT
    account_id, row_no, balance_date, end_of_day_balance, daily_amount_flow, n_transactions,
    days_since_account_creation, low_balance_streak, district_id, daily_amount_inflow,
    daily_amount_outflow
FROM fair_window
