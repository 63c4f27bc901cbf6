-- uses: eod_balance
SELECT
    account_id,
    balance_date,
    arg_max(end_of_day_balance, row_no) AS closing_balance,
    count(trans_id) AS n_bookings,
    sum(daily_amount_inflow)::DECIMAL(18, 2) AS inflow,
    sum(daily_amount_outflow)::DECIMAL(18, 2) AS outflow,
    sum(daily_amount_flow)::DECIMAL(18, 2) AS net_flow,
    if(net_flow > 0, 'inflow', 'outflow') AS flow_category
FROM eod_balance
GROUP BY account_id, balance_date
