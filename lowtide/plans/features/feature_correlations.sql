-- uses: archive_values
SELECT
    a.feature_name AS feature_a,
    b.feature_name AS feature_b,
    count(a.value + b.value) AS n_rows,
    nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM archive_values AS a
JOIN archive_values AS b ON a.account_id = b.account_id AND a.place < b.place
GROUP BY ALL
