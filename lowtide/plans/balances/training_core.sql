-- uses: fair_window
SELECT DISTINCT account_id, account_id IN (SELECT account_id FROM first_incidents) AS target
FROM fair_window
