-- uses: clean_transactions, clean_accounts
SELECT
    CASE
        WHEN transaction_date IS NULL THEN 'undated'
        WHEN account.account_id IS NULL THEN 'unlisted_account'
        WHEN account_creation_date IS NULL THEN 'undated_account'
        WHEN transaction_date < account_creation_date THEN 'before_opening'
        ELSE 'counted'
    END AS treatment,
    count(*) AS n_transactions,
    sum(n_deliveries - 1)::BIGINT AS n_copies,
    coalesce(sum(if(transaction_type = 'outflow', -1, 1) * transaction_amount), 0)::DECIMAL(28, 2)
        AS net_flow
FROM clean_transactions
JOIN (SELECT trans_id, count(*) AS n_deliveries FROM bank_trans GROUP BY trans_id) USING (trans_id)
LEFT JOIN clean_accounts AS account USING (account_id)
GROUP BY treatment
