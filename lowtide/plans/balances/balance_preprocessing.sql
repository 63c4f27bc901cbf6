-- uses: eod_balance
WITH flagged AS (
    SELECT
        eod_balance.*,
        greatest(count(nullif(daily_amount_flow, 0)) OVER so_far - 1, 0) AS n_transactions,
        (balance_date - account_creation_date)::INTEGER AS days_since_account_creation,
        n_transactions >= min_transactions AND days_since_account_creation >= min_seniority_days
            AS is_primary,
        end_of_day_balance < balance_floor AS low_balance_flag,
        low_balance_flag IS DISTINCT FROM lag(low_balance_flag) OVER so_far AS starts_streak
    FROM eod_balance, rules
    WINDOW so_far AS (PARTITION BY account_id ORDER BY row_no ROWS UNBOUNDED PRECEDING)
), numbered AS (
    SELECT
        * EXCLUDE (starts_streak),
        (sum(starts_streak::INTEGER) OVER (ORDER BY account_id, row_no))::BIGINT AS streak_id
    FROM flagged
)
SELECT
    numbered.*,
    if(low_balance_flag, row_number() OVER (PARTITION BY streak_id ORDER BY row_no), 0)
        AS low_balance_streak,
    low_balance_streak >= duration_rows AND is_primary AS target
FROM numbered, rules
