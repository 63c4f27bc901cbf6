-- uses: balance_preprocessing
SELECT
    account_id,
    row_number() OVER (PARTITION BY account_id ORDER BY streak_id) AS episode_no,
    min(balance_date) AS start_date,
    max(balance_date) AS end_date,
    count(*) AS n_rows,
    min(end_of_day_balance) AS lowest_balance,
    bool_or(target) AS reached_target,
    bool_or(row_no = last_row_no) AS is_open
FROM (SELECT *, max(row_no) OVER (PARTITION BY account_id) AS last_row_no FROM balance_preprocessing)
WHERE low_balance_flag
GROUP BY account_id, streak_id
