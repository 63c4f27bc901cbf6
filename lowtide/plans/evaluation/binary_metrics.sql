-- uses: confusion_matrix
WITH areas AS (
    SELECT run_id, avg((sign(positive.score - negative.score) + 1) / 2) AS roc_auc
    FROM usable_scores AS positive
    JOIN usable_scores AS negative USING (run_id, fold)
    WHERE fold = 'test' AND positive.target AND NOT negative.target
    GROUP BY run_id
)
SELECT
    run_id,
    roc_auc,
    if(tp = 0, 0, tp / (tp + fp)) AS precision_score,
    if(tp = 0, 0, tp / (tp + fn)) AS recall_score,
    if(tp = 0, 0, 2 * tp / (2 * tp + fn + fp)) AS f1,
    if(tp = 0, 0, 5 * tp / (5 * tp + fn + 4 * fp)) AS f05,
    if(tp = 0, 0, 5 * tp / (5 * tp + 4 * fn + fp)) AS f2,
    if(roc_auc IS NULL, NULL, rank() OVER (ORDER BY roc_auc DESC NULLS LAST))::INTEGER AS auc_rank
FROM confusion_matrix
LEFT JOIN areas USING (run_id)
