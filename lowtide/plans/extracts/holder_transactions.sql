-- uses: clean_transactions, clean_dispositions, clean_accounts
SELECT
    trans_id, disp_id, account_id, client_id, disp_type, transaction_date, transaction_type,
    transaction_amount, district_id, account_creation_date
FROM clean_transactions
JOIN clean_dispositions USING (account_id)
JOIN clean_accounts USING (account_id)
WHERE transaction_date < '1997-01-01' AND account_creation_date < '1997-01-01'
