-- uses: roc_curve
WITH points AS (
    SELECT *, tp::HUGEINT * max(fp) OVER run - fp::HUGEINT * max(tp) OVER run AS scaled_j
    FROM roc_curve
    WHERE fold = 'train'
    WINDOW run AS (PARTITION BY run_id)
), best AS (
    SELECT * FROM points
    WHERE scaled_j > 0
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY scaled_j DESC, threshold DESC) = 1
)
SELECT run_id, threshold AS cutoff, tpr, fpr, tpr - fpr AS youden_j
FROM (SELECT DISTINCT run_id FROM points)
LEFT JOIN best USING (run_id)
