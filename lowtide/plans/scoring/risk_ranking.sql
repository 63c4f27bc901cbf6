-- uses: valid_results
WITH latest AS (
    SELECT * FROM valid_results
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY written_at DESC, line_id DESC) = 1
)
SELECT
    account_id,
    batch_name,
    probability_positive,
    district_id,
    rank() OVER (ORDER BY probability_positive DESC) AS risk_rank,
    CASE WHEN district_id IS NOT NULL
        THEN rank() OVER (PARTITION BY district_id ORDER BY probability_positive DESC)
    END AS district_rank
FROM latest
LEFT JOIN bank_account USING (account_id)
