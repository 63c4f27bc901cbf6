-- Spark SQL. Monthly amounts of one transaction type per district, before an end date.
WITH account_months AS (
    -- Summing first leaves the join one row per month even for the busiest account.
    SELECT
        transaction_type,
        account_id,
        trunc(transaction_date, 'month') AS month_start,
        count(*) AS n_transactions,
        sum(transaction_amount) AS amount
    FROM {transactions}
    WHERE transaction_type = :transaction_type
        AND transaction_date < CAST(:end_date AS DATE)
    GROUP BY ALL
)
SELECT
    transaction_type,
    district_id,
    month_start,
    sum(n_transactions) AS n_transactions,
    count(*) AS n_accounts,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS total_amount
FROM account_months
JOIN {accounts} USING (account_id)
WHERE district_id IS NOT NULL
GROUP BY ALL
