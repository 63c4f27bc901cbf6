-- uses: month_end_states
SELECT * REPLACE ({'id': account_id, 'month_end': month_end} AS account_id)
FROM (SELECT account_id, month_end FROM month_end_states WHERE is_primary)
JOIN balance_preprocessing USING (account_id)
WHERE balance_date BETWEEN month_end - 365 AND month_end
