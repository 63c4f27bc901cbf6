-- uses: valid_results
SELECT
    account_id,
    line_id,
    batch_name,
    written_at,
    probability_negative,
    probability_positive,
    count(*) OVER (PARTITION BY account_id) AS n_scores
FROM valid_results
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY written_at DESC, line_id DESC) = 1
