-- uses: clean_transactions, rules
SELECT
    account_id,
    trans_id,
    transaction_date AS balance_date,
    coalesce(if(transaction_type IN outflow_types, -transaction_amount, transaction_amount), 0)
        AS flow
FROM clean_transactions, rules
WHERE transaction_date IS NOT NULL
