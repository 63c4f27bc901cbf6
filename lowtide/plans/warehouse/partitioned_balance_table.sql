-- uses: eod_balance
SELECT
    balance_date,
    count(*) AS n_rows,
    count(DISTINCT account_id) AS n_accounts,
    sum(daily_amount_inflow)::DECIMAL(18, 2) AS total_inflow,
    sum(daily_amount_outflow)::DECIMAL(18, 2) AS total_outflow
FROM eod_balance
WHERE balance_date BETWEEN '1996-10-01' AND '1996-12-31'
GROUP BY balance_date
