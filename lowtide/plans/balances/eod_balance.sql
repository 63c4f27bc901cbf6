-- uses: bookings, clean_accounts
WITH calendar AS (
    SELECT unnest(generate_series(min(balance_date), max(balance_date), INTERVAL 1 DAY))::DATE
        AS balance_date
    FROM bookings
), entries AS (
    SELECT account_id, account_creation_date, balance_date, trans_id, coalesce(flow, 0) AS flow
    FROM clean_accounts
    JOIN calendar ON balance_date >= account_creation_date
    LEFT JOIN bookings USING (account_id, balance_date)
    WHERE account_id IN (SELECT account_id FROM bookings)
)
SELECT
    account_id,
    row_number() OVER so_far - 1 AS row_no,
    trans_id,
    balance_date,
    (sum(flow) OVER so_far)::DECIMAL(18, 2) AS end_of_day_balance,
    flow::DECIMAL(18, 2) AS daily_amount_flow,
    account_creation_date,
    greatest(flow, 0)::DECIMAL(18, 2) AS daily_amount_inflow,
    greatest(-flow, 0)::DECIMAL(18, 2) AS daily_amount_outflow
FROM entries
WINDOW so_far AS (PARTITION BY account_id ORDER BY balance_date, trans_id ROWS UNBOUNDED PRECEDING)
