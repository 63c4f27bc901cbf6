-- uses: bookings
SELECT
    account_id,
    balance_date AS flow_date,
    count(*) AS n_bookings,
    sum(greatest(flow, 0))::DECIMAL(18, 2) AS inflow,
    sum(greatest(-flow, 0))::DECIMAL(18, 2) AS outflow,
    sum(flow)::DECIMAL(18, 2) AS net_flow
FROM bookings
GROUP BY ALL
