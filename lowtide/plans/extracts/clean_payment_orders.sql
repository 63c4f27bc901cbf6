-- uses: payment_purposes
SELECT DISTINCT
    order_id,
    account_id,
    bank_to AS order_bank_to,
    account_to AS order_account_to,
    amount AS order_amount,
    coalesce(purpose, 'unknown') AS k_symbol
FROM bank_order
LEFT JOIN payment_purposes USING (k_symbol)
