-- uses: balance_preprocessing
WITH outcomes AS (
    SELECT
        account_id,
        count(*) FILTER (established AND low_balance_streak = 20) AS n_incidents,
        if(n_incidents > 0, 'bad', 'good') AS outcome,
        bool_or(established AND low_balance_streak >= 20) AS ever_distressed,
        bool_or(established AND low_balance_streak < 20) AS ever_sound
    FROM (
        SELECT *, row_no >= 50 AND days_since_account_creation >= 30 AS established
        FROM balance_preprocessing
    )
    GROUP BY account_id
)
SELECT *
FROM clean_accounts
JOIN outcomes USING (account_id)
WHERE account_creation_date < '1997-01-01'
