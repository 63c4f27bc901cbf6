-- uses: clean_transactions
SELECT * FROM clean_transactions WHERE transaction_date IS NOT NULL
