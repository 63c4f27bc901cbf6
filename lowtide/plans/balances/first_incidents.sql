-- uses: balance_preprocessing
SELECT
    account_id,
    min(balance_date) AS incident_date,
    district_id,
    incident_date - duration_rows - history_days AS t0,
    incident_date - duration_rows AS t1
FROM rules, balance_preprocessing
JOIN bank_account USING (account_id)
WHERE target
GROUP BY account_id, district_id, duration_rows, history_days
HAVING t0 > (SELECT min(balance_date) FROM eod_balance)
