-- uses: balance_preprocessing
SELECT account_id, row_no, balance_date AS incident_date, end_of_day_balance
FROM balance_preprocessing
WHERE low_balance_streak = 20 AND row_no >= 50 AND days_since_account_creation >= 30
