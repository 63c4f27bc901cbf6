-- uses: valid_results, balance_preprocessing
WITH scored AS (
    SELECT batch_name, account_id, probability_positive AS score, written_at::DATE AS scoring_day
    FROM valid_results
    WHERE probability_positive BETWEEN 0 AND 1
    QUALIFY row_number() OVER (
        PARTITION BY batch_name, account_id ORDER BY written_at DESC, line_id DESC
    ) = 1
), judged AS (
    SELECT batch_name, score, bool_or(target AND balance_date > scoring_day) AS distressed
    FROM scored
    JOIN balance_preprocessing USING (account_id)
    WHERE balance_date BETWEEN scoring_day AND scoring_day + 30
    GROUP BY batch_name, account_id, score, scoring_day
    HAVING max(balance_date) = scoring_day + 30
        AND arg_max(is_primary AND NOT target, row_no) FILTER (balance_date = scoring_day)
), outcomes AS (
    SELECT batch_name, count(*) AS n, count(*) FILTER (distressed) AS hits, avg(score) AS mean
    FROM judged
    GROUP BY batch_name
), areas AS (
    SELECT batch_name, avg((sign(positive.score - negative.score) + 1) / 2) AS roc_auc
    FROM judged AS positive
    JOIN judged AS negative USING (batch_name)
    WHERE positive.distressed AND NOT negative.distressed
    GROUP BY batch_name
)
SELECT
    batch_name,
    n_scored,
    coalesce(n, 0) AS n_judged,
    coalesce(hits, 0) AS n_distressed,
    mean AS mean_probability,
    roc_auc,
    roc_auc >= 0.7 AS meets_goal
FROM (SELECT batch_name, count(*) AS n_scored FROM scored GROUP BY batch_name)
LEFT JOIN outcomes USING (batch_name)
LEFT JOIN areas USING (batch_name)
