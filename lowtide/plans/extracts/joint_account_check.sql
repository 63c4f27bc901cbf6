SELECT client_id, count(*) AS n_links, count(DISTINCT account_id) AS n_accounts
FROM bank_disp
JOIN bank_account USING (account_id)
WHERE client_id IS NOT NULL
GROUP BY client_id
HAVING count(*) > 1
