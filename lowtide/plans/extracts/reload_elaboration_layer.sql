-- uses: clean_transactions, clean_accounts, clean_cards, clean_loans
SELECT
    'bank_account' AS table_name,
    'account_creation_date' AS column_name,
    count(day) AS n_dated,
    count(*) - count(day) AS n_null,
    min(day) AS first_date,
    max(day) AS last_date
FROM (SELECT account_creation_date AS day FROM clean_accounts)
UNION ALL
SELECT 'bank_card', 'card_issued_date', count(day), count(*) - count(day), min(day), max(day)
FROM (SELECT card_issued_date AS day FROM clean_cards)
UNION ALL
SELECT 'bank_loan', 'loan_date', count(day), count(*) - count(day), min(day), max(day)
FROM (SELECT loan_date AS day FROM clean_loans)
UNION ALL
SELECT 'bank_loan', 'estimated_loan_end_date', count(day), count(*) - count(day), min(day), max(day)
FROM (SELECT estimated_loan_end_date AS day FROM clean_loans)
UNION ALL
SELECT 'bank_trans', 'transaction_date', count(day), count(*) - count(day), min(day), max(day)
FROM (SELECT transaction_date AS day FROM clean_transactions)
