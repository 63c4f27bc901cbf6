-- uses: balance_preprocessing
WITH streaks AS (
    SELECT
        account_id,
        balance_date,
        is_primary,
        balance_floor,
        row_no - max(if(end_of_day_balance >= balance_floor, row_no, -1))
            OVER (PARTITION BY account_id, balance_floor ORDER BY row_no) AS streak
    FROM (SELECT *, unnest([10000, 20000, 30000]) AS balance_floor FROM balance_preprocessing)
), scenarios AS (
    SELECT balance_floor, unnest([10, 20, 40]) AS duration_rows
    FROM (SELECT unnest([10000, 20000, 30000]) AS balance_floor)
)
SELECT
    balance_floor,
    duration_rows,
    count(DISTINCT account_id) AS n_primary,
    count(DISTINCT account_id) FILTER (streak >= duration_rows) AS n_distressed,
    count(*) FILTER (streak >= duration_rows) AS n_target_rows,
    min(balance_date) FILTER (streak >= duration_rows) AS first_distress_date
FROM scenarios
LEFT JOIN (SELECT * FROM streaks WHERE is_primary) USING (balance_floor)
GROUP BY ALL
