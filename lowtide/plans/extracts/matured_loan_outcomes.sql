-- uses: clean_loans
SELECT
    loan_id, account_id, loan_date, loan_principal, loan_status,
    count(*) OVER (PARTITION BY loan_status) AS n_with_status
FROM clean_loans
WHERE loan_date < '1997-01-01' AND loan_status IN ('defaulted', 'paid_no_arrears')
