-- uses: select_by_kurtosis
WITH ranked AS (
    SELECT
        account_id,
        value,
        dense_rank() OVER (ORDER BY round(excess_kurtosis, 6) NULLS LAST, place) AS flatness
    FROM archive_values
    JOIN select_by_kurtosis USING (feature_name)
)
SELECT
    account_id,
    list_transform(
        list(a.value / (b.value + 2 ** -52) ORDER BY a.flatness, b.flatness)[:1000],
        lambda quotient: if(isfinite(quotient), quotient, NULL)
    ) AS ratios
FROM ranked AS a
JOIN ranked AS b USING (account_id)
WHERE a.flatness <> b.flatness
GROUP BY account_id
