-- uses: balance_preprocessing
SELECT
    account_id,
    end_of_day_balance AS current_balance,
    balance_date AS last_booking_date,
    n_transactions,
    is_primary,
    low_balance_flag
FROM balance_preprocessing
WHERE trans_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY row_no DESC) = 1
