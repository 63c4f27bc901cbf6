-- uses: clean_transactions, clean_accounts, clean_cards
WITH dated (table_name, day) AS (
    SELECT 'transactions', transaction_date FROM clean_transactions
    UNION ALL SELECT 'accounts', account_creation_date FROM clean_accounts
    UNION ALL SELECT 'cards', card_issued_date FROM clean_cards
), counted AS (
    SELECT
        table_name,
        CASE WHEN day IS NULL THEN 'undated' WHEN day < '1997-01-01' THEN 'past' ELSE 'future' END
            AS period,
        count(*) AS n,
        min(day) AS first_date,
        max(day) AS last_date
    FROM dated
    GROUP BY ALL
), lines AS (
    SELECT table_name, unnest(['past', 'future', 'undated']) AS period
    FROM (SELECT unnest(['transactions', 'accounts', 'cards']) AS table_name)
)
SELECT table_name, period, coalesce(n, 0) AS n_rows, first_date, last_date
FROM lines
LEFT JOIN counted USING (table_name, period)
