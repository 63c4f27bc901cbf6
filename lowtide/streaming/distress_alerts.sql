-- uses: balance_preprocessing
SELECT account_id, balance_date AS alert_date, end_of_day_balance, low_balance_streak
FROM balance_preprocessing
WHERE target
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY row_no) = 1
