-- uses: balance_preprocessing
SELECT
    account_id,
    last_day(balance_date) AS month_end,
    arg_max(end_of_day_balance, row_no) AS closing_balance,
    arg_max(is_primary, row_no) AS is_primary,
    arg_max(target, row_no) AS in_distress,
    lead(bool_or(target)) OVER (PARTITION BY account_id ORDER BY month_end) AS distress_next_month
FROM balance_preprocessing
GROUP BY account_id, month_end
HAVING max(balance_date) = month_end
