-- uses: clean_loans
SELECT loan_id, loan_date, loan_tenor_months, estimated_loan_end_date, loan_principal, loan_status
FROM clean_loans
WHERE estimated_loan_end_date < '1997-01-01'
