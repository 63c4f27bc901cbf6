-- uses: archive_values
SELECT account_id, feature_name, if(isfinite(quotient), quotient, NULL) AS value
FROM (
    SELECT
        account_id,
        a.feature_name || '_ratio_' || b.feature_name AS feature_name,
        a.value / (b.value + 2 ** -52) AS quotient
    FROM archive_values AS a
    JOIN archive_values AS b USING (account_id)
    WHERE a.place <> b.place AND contains(a.feature_name, '_10_') AND contains(b.feature_name, '_10_')
)
