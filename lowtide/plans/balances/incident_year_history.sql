-- uses: incident_events
SELECT
    account_id, event.row_no AS incident_row_no, entry.row_no, incident_date, balance_date,
    entry.end_of_day_balance, daily_amount_flow
FROM incident_events AS event
JOIN eod_balance AS entry USING (account_id)
WHERE balance_date BETWEEN incident_date - INTERVAL 1 YEAR AND incident_date
