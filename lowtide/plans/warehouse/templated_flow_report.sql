-- uses: clean_transactions
SELECT
    transaction_type,
    district_id,
    date_trunc('month', transaction_date)::DATE AS month_start,
    count(*) AS n_transactions,
    count(DISTINCT account_id) AS n_accounts,
    coalesce(sum(transaction_amount), 0)::DECIMAL(18, 2) AS total_amount
FROM clean_transactions
JOIN bank_account USING (account_id)
WHERE transaction_type IN ('inflow', 'outflow')
    AND transaction_date < '1997-01-01'
    AND district_id IS NOT NULL
GROUP BY ALL
