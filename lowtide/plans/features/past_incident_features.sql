-- uses: training_history
SELECT
    account_id,
    avg((low_balance_streak > 0)::INTEGER) AS low_balance_share,
    count(*) FILTER (low_balance_streak = 1) AS n_falls,
    count(*) FILTER (low_balance_streak = 20) AS n_full_streaks,
    max(low_balance_streak) AS longest_streak,
    max(row_no) - max(row_no) FILTER (low_balance_streak > 0) AS rows_since_low
FROM training_history
GROUP BY account_id
