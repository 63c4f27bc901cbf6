-- uses: clean_dispositions, clean_accounts
SELECT *, if(account_creation_date < '1997-01-01', 'past', 'future') AS period
FROM clean_dispositions
JOIN clean_accounts USING (account_id)
WHERE account_creation_date IS NOT NULL
